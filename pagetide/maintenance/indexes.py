"""Secondary indexes on the current pages table, by user and by page id."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.decoding.records import load_records
from pagetide.operators.key_filter import split_by_bloom_filter
from pagetide.schemas import INT, STRING, struct_of
from pagetide.session import cached, run_concurrently, get_shuffle_parallelism
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import (
    join_path,
    list_names,
    materialize,
    create_scratch_folder,
)
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.serving import DOMAIN_PAGES
from pagetide.sources.versioned import VersionedTable

_PAGE_KEY = DOMAIN_PAGES.key.names
_ENTRY_COLUMNS = [*DOMAIN_PAGES.match_key, "index_value"]
_BUCKETS_PER_TASK = 2


class PageIndex:
    """Secondary index that maps each value of one column to its pages.

    Entries are hash-bucketed and sorted by value, so a lookup opens a single bucket and skips most of its
    data. A hot key's bucket is split across many files. The bucket count scales with the size of the cluster
    that first builds the index, and is stored in the directory name.
    """

    def __init__(self, spark: SparkSession, root: str, column: str):
        self.column = column
        prefix = f"pages_by_{column}_"
        bucket_counts = [
            int(name.removeprefix(prefix))
            for name in list_names(spark, root)
            if name.startswith(prefix)
        ]
        self._buckets = (
            bucket_counts[0]
            if bucket_counts
            else _BUCKETS_PER_TASK * get_shuffle_parallelism(spark)
        )
        self.files = VersionedTable(
            spark,
            join_path(root, f"{prefix}{self._buckets}"),
            struct_of(index_value=STRING, domain=STRING, page_id=STRING, bucket=INT),
            partition_by="bucket",
            sort_by=["index_value"],
        )

    def build(self, pages: DataFrame, tag: str | None = None) -> None:
        """Build the index from all pages where the indexed column is not null."""
        self.files.replace(self._entries(pages), tag)

    def update(self, pages: DataFrame, tag: str | None = None) -> None:
        """Sync the index entries for ``pages`` with the given rows, regardless of their previous entries.

        New entries are appended, and only buckets with stale entries are rewritten. The rows are diffed against
        the index itself, so the update is idempotent and safe to retry after a failure.
        """
        stored_entries = self.files.read()
        if self.column in _PAGE_KEY:
            # Entries for a key column never change bucket, so the other buckets can be pruned.
            stored_entries = stored_entries.filter(
                self.files.in_partitions(self.files.partitions_of(self._entries(pages)))
            )
        candidates, unaffected = split_by_bloom_filter(stored_entries, pages, _PAGE_KEY)
        with cached(self._compare(candidates, pages)) as entries:
            missing, stale, unchanged = (
                entries.filter(F.col("action") == action).drop("action")
                for action in ("add", "remove", "keep")
            )
            if buckets := self.files.partitions_of(stale):
                self.files.replace_partitions(
                    unaffected.unionByName(unchanged), buckets
                )
            self.files.append(self.files.clustered(missing), tag)

    def follow(self, pages: KeyedTable, alongside: Sequence["PageIndex"] = ()) -> None:
        """Incrementally index the upserts to ``pages`` since the last call, or rebuild if the table was rewritten.

        ``alongside`` lists other indexes on the table to update too. Changes are computed once per distinct checkpoint.
        """
        spark, pages, indexes_by_checkpoint = (
            self.files.spark,
            pages.pinned(),
            defaultdict(list),
        )
        for index in (self, *alongside):
            indexes_by_checkpoint[index.files.last_tag()].append(index)
        for checkpoint, indexes in indexes_by_checkpoint.items():
            value_cols = [
                index.column for index in indexes if index.column not in _PAGE_KEY
            ]
            change_feed = pages.changes_since(checkpoint, value_cols)
            if change_feed is None:
                run_concurrently(
                    spark,
                    *[
                        partial(index.build, pages.read(), pages.files.position())
                        for index in indexes
                    ],
                )
            else:
                changes, position = change_feed
                with cached(
                    changes.select(*_PAGE_KEY, *[f"new.{name}" for name in value_cols])
                ) as affected_pages:
                    run_concurrently(
                        spark,
                        *[
                            partial(index.update, affected_pages, position)
                            for index in indexes
                        ],
                    )

    def compact(self) -> None:
        """Compact and re-sort only the buckets with appended entries. Updates never trigger compaction."""
        self.files.compact()

    def read(self) -> DataFrame:
        """Return all index entries, including their ``bucket``."""
        return self.files.read()

    def lookup(self, value: str) -> DataFrame:
        """Return the domain and page id of every page whose indexed column equals ``value``."""
        bucket_entries = self.read().filter(
            F.col("bucket") == self._bucket_of(F.lit(value))
        )
        return bucket_entries.filter(F.col("index_value") == value).select(_PAGE_KEY)

    def _bucket_of(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(self._buckets)).cast("int")

    def _entries(self, pages: DataFrame) -> DataFrame:
        entries = pages.select(
            F.col(self.column).alias("index_value"), *_PAGE_KEY
        ).dropna(subset="index_value")
        return entries.withColumn("bucket", self._bucket_of(F.col("index_value")))

    def _compare(self, stored_entries: DataFrame, pages: DataFrame) -> DataFrame:
        """Diff ``stored_entries`` against ``pages``, labeling each entry with an ``action``: add, remove or keep."""
        # Include pages with a null value so that their previous entries are removed.
        expected_entries = pages.groupBy(
            *DOMAIN_PAGES.match_key, F.col(self.column).alias("index_value")
        ).count()
        combined = expected_entries.unionByName(
            stored_entries.select(*_ENTRY_COLUMNS, F.lit(-1).alias("count"))
        )
        window = Window.partitionBy(*DOMAIN_PAGES.match_key).orderBy("index_value")
        page_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        entry_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        is_stored = F.col("count") < 0
        is_affected = F.max("count").over(page_window) > 0
        delta = F.sum("count").over(entry_window)
        action = (
            F.when(is_stored & is_affected & (delta < 0), "remove")
            .when(is_stored, "keep")
            .when(delta > 0, "add")
        )
        entries = combined.select(*_ENTRY_COLUMNS, action.alias("action")).dropna(
            subset=["index_value", "action"]
        )
        return entries.withColumn("bucket", self._bucket_of(F.col("index_value")))


def touched_pages(stored_pages: DataFrame, records: DataFrame) -> DataFrame:
    """Return each page written by ``records``, with its new (``add``) and old (``remove``) indexed values."""
    indexed_values = F.struct(*DOMAIN_PAGES.lookup_columns)
    writes_by_page = records.dropna(subset=_PAGE_KEY).groupBy(*DOMAIN_PAGES.match_key)
    latest = writes_by_page.agg(
        F.max_by(indexed_values, F.struct(*DOMAIN_PAGES.order.names)).alias("add")
    )
    return latest.join(
        stored_pages.select(*_PAGE_KEY, indexed_values.alias("remove")),
        DOMAIN_PAGES.match_key,
        "left",
    )


def compute_index_changes(affected_pages: DataFrame) -> DataFrame:
    """Return the net entries to ``add`` to and ``remove`` from both indexes for the affected pages."""

    def build_entry(column: str, action: str) -> Column:
        has_changed = ~F.col("add")[column].eqNullSafe(F.col("remove")[column])
        value = F.when(has_changed, F.col(action)[column])
        return F.struct(
            F.lit(column).alias("index_name"),
            value.alias("index_value"),
            *_PAGE_KEY,
            F.lit(action).alias("index_action"),
        )

    entries = [
        build_entry(column, action)
        for column in DOMAIN_PAGES.lookup_columns
        for action in ("add", "remove")
    ]
    return affected_pages.select(F.inline(F.array(*entries))).dropna(
        subset="index_value"
    )


def maintain_page_indexes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Index the stored pages, apply the updates from the processed topic, and return the index changes."""
    target = target or create_scratch_folder(spark, "indexes")
    stored_pages = load_table(spark, data_dir, "domain_pages")
    records = load_records(spark, data_dir, [*_PAGE_KEY, "user_id"])
    affected_pages = materialize(touched_pages(stored_pages, records), "touched-pages")

    def maintain_index(column: str) -> None:
        index = PageIndex(spark, target, column)
        if not index.files.exists():
            index.build(stored_pages)
        index.update(affected_pages.select(*_PAGE_KEY, "add.user_id"))

    run_concurrently(
        spark,
        *[partial(maintain_index, column) for column in DOMAIN_PAGES.lookup_columns],
    )
    return compute_index_changes(affected_pages)
