"""Hourly count views: a rollup that always accepts corrections, and immutable counts for closed hours."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide import defaults
from pagetide.functions.periods import DAY_COLUMN, REPORT_DELAY, Period
from pagetide.functions.times import to_utc_date, truncate_to_hour, timestamp_literal
from pagetide.maintenance.hourly_summary import HourlySummary, compute_count_deltas
from pagetide.plans.serving.hourly import count_pages_per_hour, build_whole_hour_report
from pagetide.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    struct_of,
)
from pagetide.session import cached, run_concurrently
from pagetide.sources.folders import join_path, create_scratch_folder
from pagetide.sources.keyed import KeyedTable, TableLayout
from pagetide.sources.parquet import append_idempotent
from pagetide.sources.progress import BatchEnd
from pagetide.sources.serving import CREATED_PAGES
from pagetide.sources.topics import Topic
from pagetide.sources.versioned import VersionedTable
from pagetide.streaming.runner import StreamRunner, batch_idempotency_key
from pagetide.streaming.views.base import UPDATE_ORDER, LiveView, upsert_batch

CONFLICTING_FLAGS = TableLayout(
    "disputed_flags", CREATED_PAGES.key, struct_of(user_is_bot=BOOLEAN), UPDATE_ORDER
)

_CREATION_KEY = CREATED_PAGES.match_key


class HourlyRollup(LiveView):
    """Page creation counts per hour, domain and bot flag. Each creation counts once, under its latest flag.

    The state store holds every creation, so a batch's cost scales with its own size. A correction must also
    decrement the group it was previously counted in. That group is given by the creation's original flag,
    unless it has conflicting flags: in those rare cases, a side table tracks the flag that was counted.
    """

    name = "hourly_rollup"
    fields = CREATED_PAGES.columns

    def follow(
        self, runner: StreamRunner, messages: DataFrame, source: Topic
    ) -> list[StreamingQuery]:
        # The timestamp only identifies the micro-batch. Batch order is irrelevant, so the clock may move backwards.
        flag = F.struct("user_is_bot")
        batch_flag = F.struct(F.current_timestamp().alias("batch"), "user_is_bot")
        creations = (
            CREATED_PAGES.writes(self.records(messages))
            .withColumn("seen_in", batch_flag)
            .groupBy(*_CREATION_KEY)
            .agg(
                F.max_by("user_is_bot", F.struct(*CREATED_PAGES.order.names)).alias(
                    "user_is_bot"
                ),
                (F.min(flag) != F.max(flag)).alias("is_disputed"),
                F.array(F.min("seen_in"), F.max("seen_in")).alias("sightings"),
            )
        )
        prior_occurrence = F.get(
            F.filter(
                "sightings",
                lambda occurrence: occurrence["batch"] != F.current_timestamp(),
            ),
            0,
        )
        updates = creations.withColumn("earlier", prior_occurrence).filter(
            F.col("earlier").isNull() | F.col("is_disputed")
        )
        return [
            runner.start(
                self.name,
                updates.writeStream.outputMode("update").foreachBatch(self._count),
            )
        ]

    def read(self) -> DataFrame:
        return self.summary.read()

    @property
    def summary(self) -> HourlySummary:
        """The persisted hourly counts."""
        return HourlySummary(self.spark, self.path)

    def _count(self, creations: DataFrame, batch_id: int) -> None:
        summary = self.summary
        idempotency_key = batch_idempotency_key(creations, batch_id)
        conflicting_flags = KeyedTable(self.spark, self.root, CONFLICTING_FLAGS)
        with cached(creations):
            # Update the summary first: its deltas depend on the side table's state before this batch.
            if summary.files.last_tag() != idempotency_key:
                summary.add(
                    _compute_count_deltas(creations, conflicting_flags.read()),
                    idempotency_key,
                )
            upsert_batch(conflicting_flags, creations.filter("is_disputed"), batch_id)


class ClosedHours(LiveView):
    """Distinct page creations per hour and domain, published once after a one-hour grace period.

    Creations are buffered in ``open_hours`` until their hour closes; records that arrive after that are not
    counted. A backlog is read in bounded batches and in any order, so a record can only close hours once
    every message published before it has been read. A record whose event time is after its arrival time
    would close hours prematurely, so it is quarantined in ``future_records``.
    """

    name = "closed_hours"
    fields = CREATED_PAGES.key.names

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        counts_schema = struct_of(
            hour_start=TIMESTAMP,
            domain=STRING,
            number_of_pages=LONG,
            **{DAY_COLUMN: DATE}
        )
        # This table's tag is the end of the last closed hour, in epoch microseconds.
        self.published = VersionedTable(spark, self.path, counts_schema, DAY_COLUMN)
        self.open_hours = VersionedTable(
            spark,
            join_path(root, "open_hours"),
            struct_of(CREATED_PAGES.key, msg_time=TIMESTAMP),
        )

    def follow(
        self, runner: StreamRunner, messages: DataFrame, source: Topic
    ) -> list[StreamingQuery]:
        def process_batch(records: DataFrame, batch_id: int) -> None:
            self._take_in(records, batch_idempotency_key(records, batch_id))
            self._close_hours(
                source.unread(
                    BatchEnd.of(self.spark, runner.progress_of(self.name), batch_id)
                )
            )

        return [
            runner.start(
                self.name,
                self.records(messages).writeStream.foreachBatch(process_batch),
            )
        ]

    def read(self) -> DataFrame:
        return self.published.read().drop(DAY_COLUMN)

    def _take_in(self, records: DataFrame, idempotency_key: str) -> None:
        is_future_dated = F.col("created_at") > F.col("msg_time")
        with cached(
            records.withColumn("msg_value", F.when(is_future_dated, F.col("msg_value")))
        ) as batch:
            future_records = batch.filter(is_future_dated).select(
                *MESSAGE_SCHEMA.names, "created_at"
            )
            valid_records = batch.filter(~is_future_dated & self._is_open()).dropna(
                subset=self.fields
            )
            run_concurrently(
                batch.sparkSession,
                lambda: append_idempotent(
                    future_records,
                    join_path(self.root, "future_records"),
                    idempotency_key,
                ),
                lambda: self.open_hours.append(valid_records),
            )

    def _close_hours(self, unread: DataFrame) -> None:
        (min_unread_time,) = unread.agg(F.unix_micros(F.min("msg_time"))).first()
        precedes_backlog = (
            F.lit(True)
            if min_unread_time is None
            else F.col("msg_time") <= timestamp_literal(min_unread_time)
        )
        pending = self.open_hours.read().filter(self._is_open())
        max_event_time = F.max(F.when(precedes_backlog, F.col("created_at")))
        bounds = F.min("created_at"), truncate_to_hour(max_event_time - REPORT_DELAY)
        min_event_time, cutoff = pending.agg(*map(F.unix_micros, bounds)).first()
        if cutoff is not None and min_event_time < cutoff:
            finalized = (
                pending.filter(F.col("created_at") < timestamp_literal(cutoff))
                .select(_CREATION_KEY)
                .distinct()
            )
            counts = count_pages_per_hour(finalized).withColumn(
                DAY_COLUMN, to_utc_date("hour_start")
            )
            self.published.append(self.published.clustered(counts), tag=str(cutoff))
            self.open_hours.replace(self.open_hours.read().filter(self._is_open()))
        for table in (self.published, self.open_hours):
            if table.is_fragmented():
                table.compact()

    def _is_open(self) -> Column:
        closed_until = self.published.last_tag()
        return (
            F.lit(True)
            if closed_until is None
            else F.col("created_at") >= timestamp_literal(int(closed_until))
        )


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain hourly counts by domain and bot flag, accepting arbitrarily late records and corrections."""
    return HourlyRollup.catch_up(spark, data_dir, target)


def stream_hourly_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.NOW,
    target: str | None = None,
) -> DataFrame:
    """Refresh the hourly rollup and build the whole-hour report from it, without scanning page-level data."""
    target = target or create_scratch_folder(spark, HourlyRollup.name)
    stream_hourly_rollup(spark, data_dir, target)
    return build_whole_hour_report(
        HourlyRollup(spark, target).summary.read_whole_hours(
            Period.whole_hours_back(now)
        )
    )


def stream_closed_hours(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each hour's final domain counts once, after a one-hour grace period for late records."""
    return ClosedHours.catch_up(spark, data_dir, target)


def _compute_count_deltas(
    creations: DataFrame, conflicting_flags: DataFrame
) -> DataFrame:
    """Return the deltas that count each creation under its current flag and retract its previous one, if any."""
    previous_flags = conflicting_flags.select(
        *_CREATION_KEY, F.struct("user_is_bot").alias("counted_as")
    )
    old_flag = F.when(
        F.col("earlier").isNotNull(),
        F.coalesce("counted_as", F.struct("earlier.user_is_bot")),
    )
    flags = {"old": old_flag, "new": F.struct("user_is_bot")}
    return compute_count_deltas(
        creations.join(previous_flags, _CREATION_KEY, "left").withColumns(flags)
    )
