"""Retention for the two tables that grow with every page creation: expired rows are rolled up into hourly counts."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.functions.periods import DAY_COLUMN
from pagetide.functions.times import as_utc, truncate_to_hour
from pagetide.schemas import DATE, LONG, struct_of
from pagetide.session import run_concurrently
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import create_scratch_folder
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.serving import (
    CREATED_PAGES,
    FOR_USER,
    SERVING_LAYOUTS,
    union_serving_tables,
)
from pagetide.sources.versioned import VersionedTable

# Columns that are not preserved in the rollup.
_DROPPED_COLUMNS = ("page_id", "page_title")


class RetentionManager:
    """Manages a day-partitioned table and a companion rollup table with hourly counts of its expired rows.

    Counts are committed atomically with their cutoff, which is cleared once the rows are deleted. While the cutoff
    is set, those rows are ignored, so a run can fail at any point without losing or double-counting a row.
    """

    def __init__(self, table: KeyedTable):
        self.table = table
        self._group = [
            name for name in table.layout.columns if name not in _DROPPED_COLUMNS
        ]
        fields = {name: table.files.schema[name].dataType for name in self._group}
        schema = struct_of(**fields, number_of_pages=LONG, **{DAY_COLUMN: DATE})
        self.folded = VersionedTable(
            table.files.spark, f"{table.files.path}_folded", schema, DAY_COLUMN
        )

    def expire(self, cut: datetime) -> None:
        """Roll up and delete rows created before ``cut``, rewriting only their day partitions. Stop ingestion first."""
        self._remove_folded_rows()
        expired_rows = self.table.read_detailed().filter(_is_before_cutoff(as_utc(cut)))
        if days := self.folded.partitions_of(expired_rows):
            increments = expired_rows.withColumn(
                "created_at", truncate_to_hour("created_at")
            ).select(*self._group, F.lit(1), DAY_COLUMN)
            groups = (
                self.folded.read().union(increments).groupBy(DAY_COLUMN, *self._group)
            )
            counts = groups.agg(F.sum("number_of_pages").alias("number_of_pages"))
            self.folded.replace_partitions(counts, days, tag=as_utc(cut).isoformat())
            self._remove_folded_rows()

    def read(self) -> DataFrame:
        """Return the retained rows and the rollup rows (flagged by ``is_folded``), each with its ``number_of_pages``."""
        rows = self.table.read_detailed()
        cutoff = self.folded.last_tag()
        if cutoff:
            rows = rows.filter(~_is_before_cutoff(datetime.fromisoformat(cutoff)))
        rows = rows.select(self.table.layout.columns)
        rows = rows.withColumns(
            {"number_of_pages": F.lit(1), "is_folded": F.lit(False)}
        )
        rollup_rows = (
            self.folded.read().drop(DAY_COLUMN).withColumn("is_folded", F.lit(True))
        )
        return rows.unionByName(rollup_rows, allowMissingColumns=True)

    def _remove_folded_rows(self) -> None:
        if cutoff := self.folded.last_tag():
            snapshot = self.table.pinned()
            is_expired = _is_before_cutoff(datetime.fromisoformat(cutoff))
            days = snapshot.files.partitions_of(
                snapshot.files.read().filter(is_expired)
            )
            snapshot.files.replace_partitions(
                snapshot.read_detailed().filter(~is_expired), days
            )
            self.folded.retag("")


def expire_old_creations(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = defaults.EXPIRE_BEFORE,
    target: str | None = None,
) -> DataFrame:
    """Roll up creations before ``cut`` into hourly counts and delete them. Return the counts and the retained rows.

    Operates on the tables under ``target``, which are copied from ``data_dir`` on the first run.
    """
    target = target or create_scratch_folder(spark, "retention")

    def apply_retention(name: str) -> DataFrame:
        retention = RetentionManager(KeyedTable(spark, target, SERVING_LAYOUTS[name]))
        if not retention.table.files.exists():
            retention.table.load(load_table(spark, data_dir, name))
        retention.expire(cut)
        return retention.read()

    table_names = [CREATED_PAGES.name, FOR_USER.name]
    results = dict(
        zip(
            table_names,
            run_concurrently(
                spark, *[partial(apply_retention, name) for name in table_names]
            ),
        )
    )
    rows = union_serving_tables(results, "number_of_pages", "is_folded")
    return rows.select("table_name", "is_folded", *rows.columns[1:-1])


def _is_before_cutoff(cut: datetime) -> Column:
    return (F.col(DAY_COLUMN) <= cut.date()) & (F.col("created_at") < cut)
