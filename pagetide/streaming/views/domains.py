"""Streaming views aggregated by domain."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import HOUR, floor_timestamp
from pagetide.operators.repeats import deduplicate_within_batches
from pagetide.schemas import LONG, STRING, struct_of
from pagetide.session import cached
from pagetide.sources.keyed import KeyedTable, TableLayout
from pagetide.sources.serving import DOMAIN_PAGES
from pagetide.sources.topics import Topic
from pagetide.sources.versioned import VersionedTable
from pagetide.streaming.runner import StreamRunner
from pagetide.streaming.views.base import (
    UPDATE_ORDER,
    LiveView,
    SeededView,
    upsert_batch,
)

# Intervals with no page creations, in epoch microseconds. A domain's first gap has no start and its last has no end.
DOMAIN_GAPS = TableLayout(
    "domain_silences",
    struct_of(domain=STRING, end=LONG),
    struct_of(start=LONG),
    UPDATE_ORDER,
)

_NO_START, _NO_END = -(2**61), 2**61
_INACTIVITY_THRESHOLD = HOUR
_INACTIVITY_THRESHOLD_MICROS = _INACTIVITY_THRESHOLD // timedelta(microseconds=1)


class DomainTotals(SeededView):
    """Per-domain counts of baseline pages, distinct pages added by the stream, and their total."""

    name = "domain_totals"
    fields = DOMAIN_PAGES.key.names
    baseline_table = DOMAIN_PAGES
    baseline_key = DOMAIN_PAGES.key

    def follow(
        self, runner: StreamRunner, messages: DataFrame, source: Topic
    ) -> list[StreamingQuery]:
        baseline_pages = self.baseline_stream()
        streamed_pages = deduplicate_within_batches(
            self.records(messages).select(self.fields).dropna()
        )
        distinct_pages = baseline_pages.unionByName(streamed_pages).dropDuplicates()
        totals = (
            baseline_pages.select("domain", F.lit(True).alias("is_baseline"))
            .union(distinct_pages.select("domain", F.lit(False)))
            .groupBy("domain")
            .agg(
                F.count_if("is_baseline").alias("stored_pages"),
                F.count_if(~F.col("is_baseline")).alias("number_of_pages"),
            )
            .withColumn("new_pages", F.col("number_of_pages") - F.col("stored_pages"))
        )
        writer = totals.writeStream.outputMode("complete").foreachBatch(
            lambda df, _: self._table.replace(df)
        )
        return [runner.start(self.name, writer)]

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> VersionedTable:
        schema = struct_of(
            domain=STRING, stored_pages=LONG, new_pages=LONG, number_of_pages=LONG
        )
        return VersionedTable(self.spark, self.path, schema)


class DomainSilences(LiveView):
    """Gaps of more than an hour with no new page on a domain. An ongoing gap has a null end.

    Such a gap cannot fit inside a clock hour, so each batch is reduced to its first and last creation time
    per domain and hour. These activity intervals are subtracted from the stored gaps they overlap, so late
    records can split or remove a gap. There is no other state, and only changed gaps are written.
    """

    name = DOMAIN_GAPS.name
    fields = ("domain", "created_at")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.gaps = KeyedTable(spark, root, DOMAIN_GAPS)

    def follow(
        self, runner: StreamRunner, messages: DataFrame, source: Topic
    ) -> list[StreamingQuery]:
        creations = self.records(messages).select(*self.fields).dropna()
        return [
            runner.start(self.name, creations.writeStream.foreachBatch(self._cut_gaps))
        ]

    def read(self) -> DataFrame:
        gaps, start = self.gaps.read(), F.col("start")
        (max_event_time,) = (
            gaps.filter(F.col("end") == _NO_END).agg(F.max(start)).first()
        )
        end = F.nullif("end", F.lit(_NO_END))
        inactivity_gaps = gaps.filter(
            (start != _NO_START)
            & _is_inactivity_gap(start, F.coalesce(end, F.lit(max_event_time)))
        )
        return inactivity_gaps.select(
            "domain",
            F.timestamp_micros(start).alias("silent_from"),
            F.timestamp_micros(end).alias("silent_until"),
        )

    def _cut_gaps(self, creations: DataFrame, batch_id: int) -> None:
        start, end, first, last = (
            F.col(name) for name in ("start", "end", "first", "last")
        )
        hourly_groups = creations.groupBy(
            "domain", floor_timestamp("created_at", _INACTIVITY_THRESHOLD)
        )
        event_time = F.unix_micros("created_at")
        with cached(
            hourly_groups.agg(
                F.min(event_time).alias("first"), F.max(event_time).alias("last")
            )
        ) as activity_intervals:
            (min_event_time,) = activity_intervals.agg(F.min(first)).first()
            gaps = self.gaps.read().filter(
                (end > min_event_time) & _is_inactivity_gap(start, end)
            )
            overlaps = (
                activity_intervals.join(gaps, "domain", "left")
                .withColumns(
                    {
                        "start": F.coalesce(start, F.lit(_NO_START)),
                        "end": F.coalesce(end, F.lit(_NO_END)),
                    }
                )
                .filter((first < end) & (last > start))
            )
            gap_window = Window.partitionBy("domain", end).orderBy(first)
            boundaries = overlaps.select(
                "*",
                F.coalesce(F.lag(last).over(gap_window), start).alias("previous"),
                F.lead(first).over(gap_window).alias("next"),
            )
            preceding_gap = F.when(
                _is_inactivity_gap(F.col("previous"), first), F.array("previous", first)
            )
            # The trailing gap keeps the original gap's key, so it is upserted even if it is below the threshold.
            trailing_gap = F.when(F.col("next").isNull(), F.array(last, end))
            split_gaps = boundaries.select(
                "domain",
                F.explode(F.array_compact(F.array(preceding_gap, trailing_gap))).alias(
                    "gap"
                ),
            )
            updated_gaps = split_gaps.withColumns(
                {"start": F.col("gap")[0], "end": F.col("gap")[1]}
            )
            upsert_batch(self.gaps, updated_gaps, batch_id)


def stream_domain_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain running page counts per domain, seeded from the stored table."""
    return DomainTotals.catch_up(spark, data_dir, target)


def stream_domain_silences(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a table of inactivity gaps per domain, which may indicate outages."""
    return DomainSilences.catch_up(spark, data_dir, target)


def _is_inactivity_gap(start: Column, end: Column) -> Column:
    return end - start > _INACTIVITY_THRESHOLD_MICROS
