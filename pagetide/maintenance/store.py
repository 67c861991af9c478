"""The serving store: three tables, the indexes on one and the hourly summary of another, kept in sync."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide import defaults
from pagetide.decoding.records import decode_records
from pagetide.maintenance.hourly_summary import HourlySummary
from pagetide.maintenance.indexes import PageIndex
from pagetide.session import run_concurrently
from pagetide.sources.data_folder import PROCESSED_TOPIC, load_table, processed_topic
from pagetide.sources.folders import join_path, create_scratch_folder
from pagetide.sources.journal import new_edition
from pagetide.sources.serving import (
    CREATED_PAGES,
    DOMAIN_PAGES,
    FOR_USER,
    ServingTables,
)
from pagetide.sources.topics import FolderTopic
from pagetide.streaming.runner import StreamRunner, await_streams


class ServingStore:
    """The serving store in the data folder ``root``.

    The indexes and the summary each track their position in their table's log and update incrementally from it.
    After any failure or retry, the next batch therefore leaves them identical to a full rebuild.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = ServingTables(spark, root)
        self.indexes = {
            column: PageIndex(spark, root, column)
            for column in DOMAIN_PAGES.lookup_columns
        }
        self.summary = HourlySummary(spark, join_path(root, "hourly_summary"))

    def take_over(self, data_dir: str) -> None:
        """Bootstrap the store by copying the tables of another data folder."""
        tables = self.tables.tables.items()
        load_tasks = [
            partial(table.load, load_table(self.spark, data_dir, name))
            for name, table in tables
        ]
        run_concurrently(self.spark, *load_tasks)
        self._catch_up()

    def follow(self, runner: StreamRunner, messages: DataFrame) -> list[StreamingQuery]:
        """Start a streaming query that applies the processed topic's messages to the whole store."""

        def process_batch(records: DataFrame, _: int) -> None:
            self.tables.upsert(records)
            self._catch_up()
            if self.tables[DOMAIN_PAGES.name].files.is_fragmented():
                self.compact()

        self.tables.create_if_absent()
        return [
            runner.start(
                "serve_store",
                decode_records(messages).writeStream.foreachBatch(process_batch),
            )
        ]

    def compact(self) -> None:
        """Compact the tables and indexes without changing query results."""
        run_concurrently(
            self.spark,
            self.tables.compact,
            *[index.compact for index in self.indexes.values()],
        )

    def census(self) -> DataFrame:
        """Return ``number_of_pages`` per ``measure`` and ``subject`` (a domain or user) from each part of the store."""

        def select_measure(
            df: DataFrame, measure: Column, subject: str, pages: Column
        ) -> DataFrame:
            return df.select(
                measure.alias("measure"),
                F.col(subject).alias("subject"),
                pages.alias("pages"),
            )

        one, is_bot = F.lit(1), F.col("user_is_bot")
        creator_type = (
            F.when(is_bot, "bots").when(~is_bot, "non_bots").otherwise("unflagged")
        )
        measures = [
            select_measure(
                self.tables[DOMAIN_PAGES.name].all_keys(),
                F.lit(DOMAIN_PAGES.name),
                "domain",
                one,
            ),
            select_measure(
                self.tables[FOR_USER.name].all_keys(),
                F.lit(FOR_USER.name),
                "user_id",
                one,
            ),
            select_measure(
                self.indexes["user_id"].read(), F.lit("user_index"), "index_value", one
            ),
            select_measure(
                self.summary.read(), creator_type, "domain", F.col("number_of_pages")
            ),
        ]
        return (
            reduce(DataFrame.union, measures)
            .groupBy("measure", "subject")
            .agg(F.sum("pages").alias("number_of_pages"))
        )

    def _catch_up(self) -> None:
        index, *other_indexes = self.indexes.values()
        update_indexes = partial(
            index.follow, self.tables[DOMAIN_PAGES.name], alongside=other_indexes
        )
        run_concurrently(
            self.spark,
            partial(self.summary.follow, self.tables[CREATED_PAGES.name]),
            update_indexes,
        )


def keep_serving_store_current(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bootstrap from the stored tables, replay the processed topic in four runs, and return page counts after each.

    This simulates the ``serve-store`` job in a new edition under ``target``. Each run consumes the next two days
    of messages and resumes from the previous run's store and checkpoint. Tables are compacted between runs.
    """
    messages = processed_topic(spark, data_dir).read(spark)
    message_run_no = 1 + sum(
        (F.col("msg_time") >= split).cast("int") for split in defaults.RUN_SPLITS
    )
    run_counts = []
    with new_edition(spark, target or create_scratch_folder(spark, "store")) as folder:
        runner = StreamRunner(spark, join_path(folder, "progress"))
        replay_topic = FolderTopic(join_path(folder, PROCESSED_TOPIC))
        ServingStore(spark, folder).take_over(data_dir)
        for run_no in range(1, len(defaults.RUN_SPLITS) + 2):
            store = ServingStore(spark, folder)
            publish_messages = partial(
                replay_topic.publish,
                messages.filter(message_run_no == run_no),
                f"run-{run_no}",
            )
            run_concurrently(spark, store.tables.compact, publish_messages)
            if run_no > 1:
                # Count the previous run after compaction to avoid merging its logs twice.
                # A read is pinned to the table's version at that time, so later runs do not alter these counts.
                run_counts.append(store.census())
            await_streams(store.follow(runner, replay_topic.stream(spark)))
        run_counts.append(store.census())
    numbered_counts = [
        counts.select(F.lit(run_no).alias("run_no"), "*")
        for run_no, counts in enumerate(run_counts, 1)
    ]
    return reduce(DataFrame.union, numbered_counts)
