"""Pre-aggregated page creation counts per hour, domain and bot flag, so reports avoid rescanning the source table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.decoding.records import load_records
from pagetide.functions.periods import DAY_COLUMN, Period
from pagetide.functions.times import to_utc_date, truncate_to_hour
from pagetide.plans.serving.hourly import count_pages_per_hour
from pagetide.schemas import DATE, BOOLEAN, LONG, STRING, TIMESTAMP, struct_of
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import join_path, materialize, create_scratch_folder
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.serving import CREATED_PAGES
from pagetide.sources.versioned import VersionedTable

GROUP_KEY = ["hour_start", "domain", "user_is_bot"]


class HourlySummary:
    """Summary table of ``number_of_pages`` per hour, domain and bot flag. A null flag forms its own group."""

    def __init__(self, spark: SparkSession, path: str):
        schema = struct_of(
            hour_start=TIMESTAMP,
            domain=STRING,
            user_is_bot=BOOLEAN,
            number_of_pages=LONG,
        )
        self.files = VersionedTable(
            spark, path, struct_of(schema, **{DAY_COLUMN: DATE}), DAY_COLUMN, GROUP_KEY
        )

    def read(self) -> DataFrame:
        """Return the counts for all non-empty groups."""
        return self.files.read().drop(DAY_COLUMN)

    def read_whole_hours(self, period: Period) -> DataFrame:
        """Return the counts for hours that start within ``period``. Other day partitions are pruned."""
        return period.select(self.files.read(), "hour_start").drop(DAY_COLUMN)

    def recount(self, created_pages: DataFrame, tag: str | None = None) -> None:
        """Rebuild the summary from scratch."""
        self.files.replace(
            _with_day(count_pages_per_hour(created_pages, "user_is_bot")), tag
        )

    def add(self, deltas: DataFrame, tag: str | None = None) -> DataFrame:
        """Apply signed ``number_of_pages`` deltas to their groups, rewriting only the affected day partitions.

        Groups whose count drops to zero are removed. ``deltas`` is scanned several times. Returns the
        changed groups with ``pages_before`` and ``pages_after``.
        """
        deltas = _with_day(deltas.select(*GROUP_KEY, "number_of_pages"))
        days = self.files.partitions_of(deltas)
        stored_counts = self.files.read().filter(self.files.in_partitions(days))
        merged = (
            stored_counts.withColumn("before", F.col("number_of_pages"))
            .unionByName(deltas.withColumn("before", F.lit(0)))
            .groupBy(DAY_COLUMN, *GROUP_KEY)
            .agg(
                F.sum("before").alias("pages_before"),
                F.sum("number_of_pages").alias("pages_after"),
            )
        )
        new_count = F.col("pages_after")
        self.files.replace_partitions(
            merged.filter(new_count != 0).withColumn("number_of_pages", new_count),
            days,
            tag,
        )
        return merged.filter(new_count != F.col("pages_before")).drop(DAY_COLUMN)

    def follow(self, creations: KeyedTable) -> DataFrame | None:
        """Incrementally apply the upserts made to ``creations`` since the last call, and return the changed groups.

        Each new or corrected creation adds one count or moves one between groups. The checkpoint is committed
        atomically with the counts, so each change is counted exactly once even if a run fails. On the first call,
        or if the table has been rewritten since the last one, this rebuilds the summary and returns None.
        """
        change_feed = creations.changes_since(self.files.last_tag())
        if change_feed is None:
            snapshot = creations.pinned()
            self.recount(snapshot.read(), snapshot.files.position())
            return None
        changes, position = change_feed
        return self.add(materialize(compute_count_deltas(changes), "moves"), position)

    def refresh(self, created_pages: DataFrame, records: DataFrame) -> DataFrame:
        """Upsert ``records`` on top of those from earlier calls, and return the changed groups.

        A correction must decrement its previous group, so the creations are kept in a state table next to the
        summary. The first call initializes both from ``created_pages``; later calls do not read it.
        """
        state_table = KeyedTable(
            self.files.spark, join_path(self.files.path, "counted"), CREATED_PAGES
        )
        if not state_table.files.exists():
            state_table.load(created_pages)
        if self.files.last_tag() != state_table.files.position():
            self.follow(state_table)
        state_table.upsert(records)
        changed_groups = self.follow(state_table)
        state_table.compact_if_fragmented()
        return changed_groups


def compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Return the net ``number_of_pages`` delta per group: +1 for a creation's ``new`` flag, -1 for any ``old`` flag."""

    def build_delta(side: str, delta: int) -> Column:
        return F.when(
            F.col(side).isNotNull(),
            F.struct(f"{side}.user_is_bot", F.lit(delta).alias("change")),
        )

    deltas = F.inline(
        F.array_compact(F.array(build_delta("new", 1), build_delta("old", -1)))
    )
    groups = changes.select(
        truncate_to_hour("created_at").alias("hour_start"), "domain", deltas
    ).groupBy(*GROUP_KEY)
    return groups.agg(F.sum("change").alias("number_of_pages")).filter(
        F.col("number_of_pages") != 0
    )


def refresh_hourly_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the hourly summary with the topic's new, late and corrected records, and return the changed groups."""
    summary = HourlySummary(
        spark, target or create_scratch_folder(spark, "hourly-summary")
    )
    records = load_records(spark, data_dir, CREATED_PAGES.columns)
    return summary.refresh(load_table(spark, data_dir, "created_pages"), records)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY_COLUMN, to_utc_date("hour_start"))
