"""Streaming views aggregated by page creator."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide import defaults
from pagetide.functions.periods import Period
from pagetide.functions.times import MINUTE, floor_timestamp, truncate_to_hour
from pagetide.operators.repeats import deduplicate_within_batches
from pagetide.plans.serving.users import USER_COLUMNS, board_order, pages_per_named_user
from pagetide.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, struct_of
from pagetide.session import cached, default_settings
from pagetide.sources.folders import join_path
from pagetide.sources.keyed import KeyedTable, TableLayout
from pagetide.sources.serving import FOR_USER
from pagetide.sources.topics import Topic
from pagetide.sources.versioned import VersionedTable
from pagetide.streaming.runner import StreamRunner
from pagetide.streaming.views.base import (
    UPDATE_ORDER,
    LiveView,
    SeededView,
    upsert_sink,
)

FIRST_TIME_CREATORS = TableLayout(
    "first_time_creators",
    key=struct_of(user_id=STRING),
    values=struct_of(
        first_created_at=TIMESTAMP, domain=STRING, page_id=STRING, is_stored=BOOLEAN
    ),
    order=UPDATE_ORDER,
)
BURST_ALERTS = TableLayout(
    "burst_alerts",
    key=struct_of(user_text=STRING, window_start=TIMESTAMP),
    values=struct_of(number_of_pages=LONG),
    order=UPDATE_ORDER,
)

_LEADERBOARD_SCHEMA = struct_of(
    user_rank=INT,
    user_id=STRING,
    user_name=STRING,
    number_of_pages=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
)
_WINDOW_COUNTS_SCHEMA = struct_of(
    user_id=STRING, user_name=STRING, number_of_pages=LONG
)
_BURST_MINUTES = 5
_BURST_PAGES = 5
# Number of consecutive sliding windows grouped into a span. They share one row in shuffles and state.
_WINDOWS_PER_SPAN = 15
_BURST_SETTINGS = {
    # Spark rejects chained aggregations by default, as an updated row could be double-counted or dropped by a
    # watermark. This stream has no watermark and only counts what is new in an updated row.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # With one group per page, hash aggregation falls back to sorting anyway and holds every key in memory twice.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # Pages are then already sorted by user and span, so they can be counted without a hash table.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}


class TopUsers(LiveView):
    """Leaderboard of top users in the hour-aligned report window, as of the latest message.

    The window only moves forward, so earlier page creations are never stored, and expired ones are
    evicted when it advances. Counts are fully recomputed then, and at most once after each compaction.
    In between, late records and corrections update the stored counts incrementally.
    """

    name = "top_users"
    fields = FOR_USER.columns

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._board = VersionedTable(
            spark, join_path(self.path, "board"), _LEADERBOARD_SCHEMA
        )
        self._clock = VersionedTable(
            spark, join_path(self.path, "clock"), struct_of(msg_time=TIMESTAMP)
        )
        self._counts = VersionedTable(
            spark, join_path(self.path, "counts"), _WINDOW_COUNTS_SCHEMA
        )
        self._recent = KeyedTable(spark, self.path, FOR_USER)

    def follow(
        self, runner: StreamRunner, messages: DataFrame, source: Topic
    ) -> list[StreamingQuery]:
        records = self.records(messages).select(*self.fields, *FOR_USER.order.names)
        return [
            runner.start(self.name, records.writeStream.foreachBatch(self._advance))
        ]

    def read(self) -> DataFrame:
        return self._board.read()

    def _advance(self, records: DataFrame, _: int) -> None:
        with cached(records):
            previous_hour = _get_latest_hour(self._clock.read())
            hour = max(
                filter(None, [previous_hour, _get_latest_hour(records)]), default=None
            )
            if hour is None:
                return
            period = Period.whole_hours_back(hour)
            is_retained = F.col("created_at") >= period.start
            if hour == previous_hour:
                self._recent.upsert(records.filter(is_retained))
                if not period.select(records).isEmpty():
                    self._publish(period)
                self._recent.compact_if_fragmented()
            else:
                existing_records = self._recent.files.read().select(records.columns)
                self._recent.rebuild(
                    existing_records.unionByName(records).filter(is_retained)
                )
                self._publish(period)
                # Commit the new hour last, so a batch retried after a partial failure redoes the window advance.
                self._clock.replace(
                    self.spark.range(1, numPartitions=1).select(
                        F.lit(hour).alias("msg_time")
                    )
                )

    def _publish(self, period: Period) -> None:
        self._update_counts(period)
        top_users = (
            _sum_page_deltas(self._counts.read())
            .orderBy(*board_order())
            .limit(defaults.LEADERBOARD_SIZE)
        )
        leaderboard = top_users.withColumns(
            {"window_start": F.lit(period.start), "window_end": F.lit(period.end)}
        )
        rank = F.row_number().over(
            Window.partitionBy("window_start").orderBy(*board_order())
        )
        self._board.replace(leaderboard.withColumn("user_rank", rank))

    def _update_counts(self, period: Period) -> None:
        """Update per-user counts, tagging them with the source table position so no change is applied twice."""
        snapshot = self._recent.pinned()
        change_feed = snapshot.changes_since(self._counts.last_tag())
        if change_feed is None:
            self._counts.replace(
                pages_per_named_user(period.select(snapshot.read_detailed())),
                snapshot.files.position(),
            )
            return
        changes, position = change_feed
        delta_structs = [
            F.struct(
                F.col(side)["user_text"].alias("user_name"),
                F.when(F.isnotnull(side), delta).alias("step"),
            )
            for side, delta in (("old", -1), ("new", 1))
        ]
        deltas = (
            period.select(changes)
            .select("user_id", F.inline(F.array(*delta_structs)))
            .toDF(*_WINDOW_COUNTS_SCHEMA.names)
        )
        if self._counts.is_fragmented():
            self._counts.replace(
                _sum_page_deltas(self._counts.read().union(deltas)), position
            )
        else:
            self._counts.append(_sum_page_deltas(deltas), position)


class FirstTimeCreators(SeededView):
    """Earliest page of each user absent from the baseline table. A late-arriving earlier page replaces it."""

    name = FIRST_TIME_CREATORS.name
    fields = ("user_id", "domain", "page_id", "created_at")
    baseline_table = FOR_USER
    baseline_key = FIRST_TIME_CREATORS.key

    def follow(
        self, runner: StreamRunner, messages: DataFrame, source: Topic
    ) -> list[StreamingQuery]:
        page = F.struct(
            F.col("created_at").alias("first_created_at"), "domain", "page_id"
        ).alias("page")
        pages = (
            self.records(messages).dropna(subset=self.fields).select("user_id", page)
        )
        first_pages = (
            pages.unionByName(self.baseline_stream(), allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.min("page").alias("first"),
                F.bool_or(F.col("page").isNull()).alias("is_stored"),
            )
            .filter(F.col("first").isNotNull())
            .select("user_id", "first.*", "is_stored")
        )
        table = KeyedTable(self.spark, self.root, FIRST_TIME_CREATORS)
        return [runner.start(self.name, upsert_sink(first_pages, table))]

    def read(self) -> DataFrame:
        return (
            KeyedTable(self.spark, self.root, FIRST_TIME_CREATORS)
            .read()
            .filter("NOT is_stored")
            .drop("is_stored")
        )


class BurstAlerts(LiveView):
    """Alerts for non-bot users who create five or more distinct pages within five minutes.

    Windows slide by one minute. Late records are counted, and corrections never retract an alert. Each page is shuffled
    once per span of windows, not per window. Even for a hot user key, only partial counts end up in a single task.
    """

    name = BURST_ALERTS.name
    fields = ("user_text", "user_is_bot", "domain", "page_id", "created_at")

    def follow(
        self, runner: StreamRunner, messages: DataFrame, source: Topic
    ) -> list[StreamingQuery]:
        non_bot_records = (
            self.records(messages)
            .dropna(subset=self.fields)
            .filter(~F.col("user_is_bot"))
        )
        pages = non_bot_records.select(
            "user_text",
            floor_timestamp("created_at", MINUTE).alias("minute"),
            "domain",
            "page_id",
        )
        counts = _count_pages_per_window(
            _collect_page_minutes_per_span(deduplicate_within_batches(pages))
        )
        alerts = counts.filter(F.col("number_of_pages") >= _BURST_PAGES)
        with default_settings(alerts.sparkSession, _BURST_SETTINGS):
            return [
                runner.start(
                    self.name,
                    upsert_sink(
                        alerts, KeyedTable(self.spark, self.root, BURST_ALERTS)
                    ),
                )
            ]

    def read(self) -> DataFrame:
        return KeyedTable(self.spark, self.root, BURST_ALERTS).read()


def stream_top_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the top creators over a six-hour window that advances with the stream."""
    return TopUsers.catch_up(spark, data_dir, target)


def stream_first_time_creators(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a table of streamed users who are absent from the baseline table, with their first page."""
    return FirstTimeCreators.catch_up(spark, data_dir, target)


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a table of alerts for non-bot users whose page creation rate reaches the burst threshold."""
    return BurstAlerts.catch_up(spark, data_dir, target)


def _collect_page_minutes_per_span(pages: DataFrame) -> DataFrame:
    """Collect each page's minute offsets in a span: all in ``minutes``, those from prior batches in ``earlier``."""
    span = F.window(
        "minute",
        f"{_WINDOWS_PER_SPAN + _BURST_MINUTES - 1} minutes",
        f"{_WINDOWS_PER_SPAN} minutes",
    )
    minute_offset = (
        (F.unix_seconds("minute") - F.unix_seconds("span")) / MINUTE.seconds
    ).cast("int")
    # The timestamp only identifies the micro-batch. Batch order is irrelevant, so the clock may move backwards.
    batch_timestamp = F.current_timestamp()
    occurrences = (
        pages.withColumn("span", span["start"])
        .withColumn(
            "sighting",
            F.struct(minute_offset.alias("minute"), batch_timestamp.alias("batch")),
        )
        .groupBy("user_text", "span", "page_id", "domain")
        .agg(F.collect_set("sighting").alias("sightings"))
    )
    prior_minutes = F.filter(
        "sightings", lambda occurrence: occurrence["batch"] != batch_timestamp
    )["minute"]
    return occurrences.select(
        "user_text",
        "span",
        F.col("sightings.minute").alias("minutes"),
        prior_minutes.alias("earlier"),
    )


def _count_pages_per_window(page_minutes: DataFrame) -> DataFrame:
    """Return running page counts per user and window, counting a page only in the batch that first adds it."""

    def is_new_in_window(start: int) -> Column:
        window_minutes = F.lit(list(range(start, start + _BURST_MINUTES)))
        return F.arrays_overlap("minutes", window_minutes) & ~F.arrays_overlap(
            "earlier", window_minutes
        )

    counts = F.array(
        *[F.count_if(is_new_in_window(start)) for start in range(_WINDOWS_PER_SPAN)]
    )
    spans = page_minutes.groupBy("user_text", "span").agg(counts.alias("counts"))
    windows = spans.select(
        "user_text", "span", F.posexplode("counts").alias("start", "number_of_pages")
    )
    window_start = F.timestamp_seconds(
        F.unix_seconds("span") + F.col("start") * MINUTE.seconds
    )
    return windows.select(
        "user_text", window_start.alias("window_start"), "number_of_pages"
    )


def _sum_page_deltas(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*USER_COLUMNS).agg(
        F.sum("number_of_pages").alias("number_of_pages")
    )
    return totals.filter(F.col("number_of_pages") != 0)


def _get_latest_hour(messages: DataFrame) -> datetime | None:
    (seconds,) = messages.agg(
        F.unix_seconds(truncate_to_hour(F.max("msg_time")))
    ).first()
    return None if seconds is None else datetime.fromtimestamp(seconds, UTC)
