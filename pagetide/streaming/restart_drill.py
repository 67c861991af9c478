"""A recovery drill that uses real traffic to show that ingest neither loses nor reprocesses messages on restart."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.functions.times import as_utc
from pagetide.sources.data_folder import INPUT_TOPIC, PROCESSED_TOPIC, input_topic
from pagetide.sources.folders import join_path, create_scratch_folder
from pagetide.sources.journal import new_edition
from pagetide.sources.serving import ServingTables
from pagetide.sources.topics import FolderTopic, Topic
from pagetide.streaming.ingest import start_flattening, start_serving
from pagetide.streaming.runner import StreamRunner, count_input_rows, await_streams


def run_both_jobs(runner: StreamRunner, raw_topic: Topic, data_dir: str) -> DataFrame:
    """Ingest a raw topic's backlog into ``data_dir``, and return one row of input and per-table row counts."""
    spark = runner.spark
    processed_topic = FolderTopic(join_path(data_dir, PROCESSED_TOPIC))
    tables = ServingTables(spark, data_dir)
    messages_read = count_input_rows(
        *start_flattening(runner, raw_topic.stream(spark), processed_topic)
    )
    await_streams(start_serving(runner, processed_topic.stream(spark), tables))
    # Each read is pinned to the current table version, so later runs do not alter these counts.
    return tables.read_all().agg(
        F.lit(messages_read).cast("bigint").alias("messages_read"),
        *[
            F.count_if(F.col("table_name") == name).alias(f"{name}_rows")
            for name in tables.tables
        ],
    )


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = defaults.STOP_AT,
    target: str | None = None,
) -> DataFrame:
    """Replay the raw topic through both jobs in three runs, and report input and table row counts per run.

    The first run receives the messages published before ``stop_at``, the second adds the rest, and
    the third has no new input. Both jobs terminate after each run and resume from their checkpoints.
    Every drill starts from empty state, in a new edition folder under ``target``.
    """
    messages = input_topic(spark, data_dir).read(spark)
    is_before_stop = F.col("msg_time") < as_utc(stop_at)
    with new_edition(
        spark, target or create_scratch_folder(spark, "restart-drill")
    ) as folder:
        runner = StreamRunner(spark, join_path(folder, "progress"))
        replay_topic = FolderTopic(join_path(folder, INPUT_TOPIC))

        def publish_and_run(run_no: int, new_messages: DataFrame | None) -> DataFrame:
            if new_messages is not None:
                replay_topic.publish(new_messages, f"run-{run_no}")
            return run_both_jobs(runner, replay_topic, folder).select(
                F.lit(run_no).alias("run_no"), "*"
            )

        runs = [
            publish_and_run(1, messages.filter(is_before_stop)),
            publish_and_run(2, messages.filter(~is_before_stop)),
            publish_and_run(3, None),
        ]
    return reduce(DataFrame.unionByName, runs)
