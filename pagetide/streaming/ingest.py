"""The ingest pipeline: feed lines -> raw events -> flattened records -> serving tables.

Every stage is stateless and shuffle-free, so each scales with the number of source partitions.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide import defaults
from pagetide.decoding.events import flatten_to_record_messages
from pagetide.decoding.feed import (
    classify_payloads,
    filter_invalid_payloads,
    to_publishable_messages,
)
from pagetide.decoding.records import decode_records
from pagetide.plans.serving.hourly import hourly_domain_counts
from pagetide.sources.data_folder import (
    INPUT_TOPIC,
    PROCESSED_TOPIC,
    input_topic,
    processed_topic,
    table_path,
)
from pagetide.sources.feed import stream_feed_table
from pagetide.sources.folders import join_path
from pagetide.sources.parquet import append_idempotent
from pagetide.sources.serving import ServingTables
from pagetide.sources.topics import FolderTopic, Topic
from pagetide.streaming.runner import (
    StreamRunner,
    prepare_backlog_run,
    fan_out_sink,
    await_streams,
)

INVALID_PAYLOADS = "invalid_payloads"


def start_publishing(
    runner: StreamRunner, lines: DataFrame, target: Topic, quarantine_path: str
) -> list[StreamingQuery]:
    """Publish the payload of each data line to the raw topic, and quarantine invalid payloads."""
    target.create_if_absent(runner.spark)
    writer = fan_out_sink(
        classify_payloads(lines),
        lambda payloads, batch_key: target.publish(
            to_publishable_messages(payloads), batch_key
        ),
        lambda payloads, batch_key: append_idempotent(
            filter_invalid_payloads(payloads), quarantine_path, batch_key
        ),
    )
    return [runner.start("publish_feed", writer)]


def start_flattening(
    runner: StreamRunner, messages: DataFrame, target: Topic
) -> list[StreamingQuery]:
    """Publish one flattened record to the processed topic for every raw message."""
    return [
        runner.start(
            "flatten_events", target.sink(flatten_to_record_messages(messages))
        )
    ]


def start_serving(
    runner: StreamRunner,
    messages: DataFrame,
    tables: ServingTables,
    compact_every: int | None = None,
) -> list[StreamingQuery]:
    """Upsert records into the serving tables, reading and decoding the topic once for all of them.

    A batch is committed only after it is written to every table. A failed batch is retried, which is
    idempotent for tables that already have it. If a log reaches ``compact_every`` batches without
    another job compacting it, it is compacted before the next batch.
    """

    def upsert_and_compact(records: DataFrame, _: int) -> None:
        tables.upsert(records)
        tables.compact_if_fragmented(compact_every)

    tables.create_if_absent()
    return [
        runner.start(
            "serve_tables",
            decode_records(messages).writeStream.foreachBatch(upsert_and_compact),
        )
    ]


def run_ingest(runner: StreamRunner, lines: DataFrame, data_dir: str) -> None:
    """Run all three stages into ``data_dir``, raising if any fails. Later feed lines take precedence on upsert."""
    spark = runner.spark
    raw_topic = FolderTopic(join_path(data_dir, INPUT_TOPIC))
    processed_topic = FolderTopic(join_path(data_dir, PROCESSED_TOPIC))
    runner.run_chain(
        [
            lambda: start_publishing(
                runner, lines, raw_topic, join_path(data_dir, INVALID_PAYLOADS)
            ),
            lambda: start_flattening(runner, raw_topic.stream(spark), processed_topic),
            lambda: start_serving(
                runner,
                processed_topic.stream(spark),
                ServingTables(spark, data_dir, by_offset=True),
            ),
        ]
    )


def feed_to_input_topic(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the captured feed into the raw topic, and return the published messages."""
    runner, target = prepare_backlog_run(spark, "publish", target)
    raw_topic = FolderTopic(join_path(target, INPUT_TOPIC))
    await_streams(
        start_publishing(
            runner,
            _stream_feed(spark, data_dir),
            raw_topic,
            join_path(target, INVALID_PAYLOADS),
        )
    )
    return raw_topic.read(spark).select(
        F.col("msg_offset").alias("line_id"),
        F.col("msg_time").alias("received_at"),
        F.col("msg_value").cast("string").alias("payload"),
    )


def input_to_processed_topic(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the raw topic into the processed topic, and return the published messages."""
    runner, target = prepare_backlog_run(spark, "flatten", target)
    processed_topic = FolderTopic(join_path(target, PROCESSED_TOPIC))
    await_streams(
        start_flattening(
            runner, input_topic(spark, data_dir).stream(spark), processed_topic
        )
    )
    return processed_topic.read(spark).select(
        "msg_partition",
        "msg_offset",
        F.col("msg_value").cast("string").alias("processed_json"),
    )


def processed_to_serving_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the processed topic into the three serving tables, and return their rows."""
    runner, target = prepare_backlog_run(spark, "serve", target)
    tables = ServingTables(spark, target)
    await_streams(
        start_serving(runner, processed_topic(spark, data_dir).stream(spark), tables)
    )
    return tables.read_all()


def feed_to_hourly_report(
    spark: SparkSession,
    data_dir: str,
    request_time: datetime = defaults.REQUEST_TIME,
    clock_offset_hours: float = defaults.CLOCK_OFFSET_HOURS,
    target: str | None = None,
) -> DataFrame:
    """Stream the captured feed through both topics into the serving tables, and return the hourly report."""
    runner, target = prepare_backlog_run(spark, "ingest", target)
    run_ingest(runner, _stream_feed(spark, data_dir), target)
    return hourly_domain_counts(spark, target, request_time, clock_offset_hours)


def _stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed_table(spark, table_path(spark, data_dir, "feed_lines"))
