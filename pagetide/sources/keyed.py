"""Merge-on-read tables with a primary key and last-write-wins semantics.

Upserts are append-only, so their cost depends on the batch size rather than the table size. Each row
carries ordering columns, and reads keep the latest row per key. Writes are therefore idempotent and
can be applied in any order. Compaction performs the merge once so that readers need not repeat it.
"""

import copy
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.functions.periods import DAY_COLUMN
from pagetide.functions.times import to_utc_date, timestamp_literal
from pagetide.operators.key_filter import split_by_bloom_filter
from pagetide.operators.latest import (
    latest_by_key,
    merge_writes,
    merge_on_read,
    upsert_by_key,
)
from pagetide.schemas import MESSAGE_METADATA_SCHEMA, DATE, struct_of
from pagetide.sources import folders
from pagetide.sources.versioned import VersionedTable

# Marker files in the table directory that record its ordering mode, keyed by ``by_offset``.
_ORDER_MARKERS = {True: "_ORDERED_BY_OFFSET", False: "_ORDERED_BY_ARRIVAL"}


@dataclass(frozen=True)
class TableLayout:
    """The schema and storage layout of a keyed table.

    ``order`` holds the ordering columns that determine the latest row per key. ``by_day`` partitions the table by
    the date of created_at, which must then be part of the key. ``lookup_columns`` get Parquet bloom filters.
    ``most_varied`` names the key column with the highest cardinality.
    """

    name: str
    key: StructType
    values: StructType
    order: StructType = MESSAGE_METADATA_SCHEMA
    by_day: bool = False
    lookup_columns: tuple[str, ...] = ()
    most_varied: str | None = None

    @property
    def match_key(self) -> list[str]:
        """The key columns, with the highest-cardinality column first for cheaper sorts and joins."""
        return sorted(self.key.names, key=lambda name: name != self.most_varied)

    @property
    def columns(self) -> list[str]:
        """The user-facing key and value columns."""
        return self.key.names + self.values.names

    def writes(self, df: DataFrame) -> DataFrame:
        """Select the key, value and ordering columns, dropping rows with a null in any key column."""
        return df.select(*self.columns, *self.order.names).dropna(subset=self.key.names)


class KeyedTable:
    """A keyed table defined by ``layout`` and stored in the ``layout.name`` directory under ``root``.

    With ``by_offset``, writes are ordered by offset alone. This suits a feed capture, which is a single sequence of
    lines whose timestamps may not be monotonic. The first write permanently sets the table's ordering mode. Readers
    use that mode, and writes in the other mode are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: TableLayout,
        by_offset: bool = False,
    ):
        self.layout = layout
        self._by_offset = by_offset
        partition_fields = {DAY_COLUMN: DATE} if layout.by_day else {}
        # The partition column is derived from the key. Grouping by it too allows predicate pushdown to the scan.
        self._key = [*layout.match_key, *partition_fields]
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in layout.lookup_columns
        }
        self.files = VersionedTable(
            spark,
            folders.join_path(root, layout.name),
            struct_of(layout.key, layout.values, layout.order, **partition_fields),
            partition_by=DAY_COLUMN if layout.by_day else None,
            sort_by=["created_at"] if layout.by_day else layout.key.names,
            snapshot_options={
                "parquet.bloom.filter.adaptive.enabled": "true",
                **bloom_options,
            },
        )

    def create_if_absent(self) -> None:
        """Create the table directory if missing. A new table reads as empty, with its declared schema."""
        folders.make_folder(self.files.spark, self.files.path)

    def pinned(self) -> "KeyedTable":
        """Return a view of the table pinned to its current version, unaffected by later writes."""
        table = copy.copy(self)
        table.files = self.files.pinned()
        return table

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.read_detailed().select(self.layout.columns)

    def read_detailed(self) -> DataFrame:
        """Return the latest rows, including the partition, ordering and ``origin`` columns."""
        return self._current(self.files.pinned())

    def all_keys(self) -> DataFrame:
        """Return all current keys. Snapshot keys unaffected by the log need no shuffle, regardless of log size."""
        files = self.files.pinned()
        order_cols = self._order()
        keys_df, log_df = (
            df.select(*self._key, *order_cols) for df in files.snapshot_and_log()
        )
        if files.has_log():
            is_affected = F.lit(True)
            if self.layout.by_day:
                is_affected = files.in_partitions(
                    files.partitions_of(log_df, whole_files=True)
                )
            candidate_df, unchanged_df = split_by_bloom_filter(
                keys_df.filter(is_affected), log_df, self.layout.match_key
            )
            merged_df = merge_writes(candidate_df, log_df, self._key, order_cols)
            keys_df = (
                keys_df.filter(~is_affected)
                .unionByName(unchanged_df)
                .unionByName(merged_df)
            )
        return keys_df.select(self.layout.key.names)

    def changes_since(
        self, position: str | None, columns: Sequence[str] = ()
    ) -> tuple[DataFrame, str] | None:
        """Return the changes upserted since ``position``, along with the table's current position.

        The result has one row per upserted key, with ``old`` and ``new`` structs holding all value columns, or only
        ``columns`` if given. ``old`` is null for inserts. Partitioned tables scan only the affected created_at range.
        Returns None if no position is given, or if the table has since been rebuilt, repaired or compacted.
        """
        files = self.files.pinned()
        split = position and files.split_at(position)
        if not split:
            return None
        base_version, appended_df = split
        order_cols = self._order()
        columns = columns or self.layout.values.names
        required_cols = [*self._key, *columns, *order_cols]
        value_struct = F.struct(*columns)
        base_dfs = [df.select(required_cols) for df in base_version.snapshot_and_log()]
        updates_df = latest_by_key(
            appended_df.select(required_cols), self._key, order_cols
        )
        if self.layout.by_day:
            min_ts, max_ts = appended_df.agg(
                *[F.unix_micros(agg("created_at")) for agg in (F.min, F.max)]
            ).first()
            in_time_range = F.col("created_at").between(
                timestamp_literal(min_ts), timestamp_literal(max_ts)
            )
            is_affected = (
                files.in_partitions(files.partitions_of(appended_df, whole_files=True))
                & in_time_range
            )
            base_dfs = [df.filter(is_affected) for df in base_dfs]
        snapshot_df, log_df = (
            split_by_bloom_filter(df, appended_df, self.layout.match_key)[0]
            for df in base_dfs
        )
        old_df = (
            merge_writes(snapshot_df, log_df, self._key, order_cols)
            if base_version.has_log()
            else snapshot_df
        )
        old_df = old_df.select(
            *self._key,
            value_struct.alias("old"),
            F.struct(*order_cols).alias("old_place"),
        )
        new = (
            F.when(F.col("old_place") >= F.struct(*order_cols), F.col("old"))
            .otherwise(value_struct)
            .alias("new")
        )
        return (
            updates_df.join(old_df, self._key, "left").select(
                *self.layout.key.names, "old", new
            ),
            files.position(),
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert the rows of ``df``, skipping those with a null in any key column."""
        self.files.append(self._writes(df))

    def rebuild(self, df: DataFrame, base_df: DataFrame | None = None) -> None:
        """Overwrite the table with ``df``, upserted onto ``base_df`` if given. Rows in ``df`` take precedence."""
        commit = self.prepare_rebuild(df, base_df)
        commit()

    def prepare_rebuild(
        self, df: DataFrame, base_df: DataFrame | None = None
    ) -> Callable[[], None]:
        """Stage the rebuilt table and return a callable that commits it."""
        latest_df = latest_by_key(self._writes(df), self._key, self._order())
        if base_df is not None:
            latest_df = upsert_by_key(
                self._with_day(self._before_any_write(base_df)), latest_df, self._key
            )
        return self.files.prepare_replacement(latest_df)

    def load(self, base_df: DataFrame) -> None:
        """Overwrite the table with an export that has one row per key. Any later write takes precedence."""
        self.files.replace(self._with_day(self._before_any_write(base_df)))

    def repair_day(self, day: date, df: DataFrame) -> None:
        """Upsert the records created on ``day``, rewriting only that partition."""
        files = self.files.pinned()
        combined_df = files.read().unionByName(self._writes(df))
        files.replace_partitions(
            latest_by_key(combined_df, self._key, self._order()), [day.isoformat()]
        )

    def amend(self, corrected_df: DataFrame) -> None:
        """Replace rows with corrected records derived from the same messages. Later writes are preserved.

        For a table partitioned by day, only the affected partitions are rewritten.
        """
        files = self.files.pinned()
        updates_df = self._writes(corrected_df)
        df = merge_on_read(
            self._current(files).drop("origin"),
            updates_df,
            self._key,
            self._order(),
            log_wins_ties=True,
        )
        if self.layout.by_day:
            files.replace_partitions(df, files.partitions_of(updates_df))
        else:
            files.replace(df)

    def compact(self, keep_in_log: Column | None = None) -> None:
        """Merge the log into the snapshot, except for rows that match ``keep_in_log``.

        Readers see the same rows throughout, and a stream may write concurrently. For a table partitioned
        by day, only partitions with rows in the log are rewritten. Only the log and the snapshot rows it may
        overwrite are shuffled; the rest are copied directly to the new files.
        """
        files = self.files.pinned()
        if not files.has_log():
            return
        snapshot_df, log_df = files.snapshot_and_log()
        retained_log_df = None
        if keep_in_log is not None:
            retained_log_df = log_df.filter(keep_in_log)
            log_df = log_df.filter(~keep_in_log.eqNullSafe(True))
        if self.layout.by_day:
            partitions = files.partitions_of(log_df, whole_files=keep_in_log is None)
            snapshot_df = snapshot_df.filter(files.in_partitions(partitions))
        candidate_df, unchanged_df = split_by_bloom_filter(
            snapshot_df, log_df, self.layout.match_key
        )
        files.replace_log(
            merge_writes(candidate_df, log_df, self._key, self._order()),
            retained_log_df,
            unchanged_df,
        )

    def compact_if_fragmented(self, append_threshold: int | None = None) -> None:
        """Compact once the log reaches the append threshold. Skip if another job rewrites the table concurrently."""
        if self.files.is_fragmented(append_threshold):
            with suppress(FileExistsError):
                self.compact()

    def _current(self, files: VersionedTable) -> DataFrame:
        snapshot_df, log_df = files.snapshot_and_log()
        snapshot_df = snapshot_df.withColumn("origin", F.lit("snapshot"))
        log_df = log_df.withColumn("origin", F.lit("log"))
        return self._overlay(snapshot_df, log_df) if files.has_log() else snapshot_df

    def _overlay(self, snapshot_df: DataFrame, log_df: DataFrame) -> DataFrame:
        # Without partition pruning, use Parquet statistics to skip snapshot rows older than every row in the log.
        order_cols = self._order()
        may_be_newer = (
            None
            if self.layout.by_day
            else F.col(order_cols[0]) >= log_df.agg(F.min(order_cols[0])).scalar()
        )
        return merge_on_read(snapshot_df, log_df, self._key, order_cols, may_be_newer)

    def _order(self) -> list[str]:
        return (
            ["msg_offset"]
            if self._is_marked(by_offset=True)
            else self.layout.order.names
        )

    def _is_marked(self, by_offset: bool) -> bool:
        return folders.exists(
            self.files.spark,
            folders.join_path(self.files.path, _ORDER_MARKERS[by_offset]),
        )

    def _writes(self, df: DataFrame) -> DataFrame:
        if self._is_marked(not self._by_offset):
            ordering = "arrival time" if self._by_offset else "offset alone"
            raise ValueError(
                f"{self.files.path} is ordered by {ordering}, and takes no writes in another order."
            )
        folders.make_empty_file(
            self.files.spark,
            folders.join_path(self.files.path, _ORDER_MARKERS[self._by_offset]),
        )
        return self._with_day(self.layout.writes(df))

    def _with_day(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(DAY_COLUMN, to_utc_date("created_at"))
            if self.layout.by_day
            else df
        )

    def _before_any_write(self, base_df: DataFrame) -> DataFrame:
        null_order_cols = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self.layout.order
        ]
        return base_df.select(*self.layout.columns, *null_order_cols)
