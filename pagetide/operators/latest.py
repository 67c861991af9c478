"""Last-write-wins upserts: the latest write for a key replaces the entire row, including with nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols`` with nulls first.

    This is an aggregation, so every task reduces its rows to one per key before the shuffle, however
    often a key was written. Filters on key columns are pushed down through it; other filters correctly are not.
    It sorts by the key, which is about twice as fast if the highest-cardinality column comes first.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")


def upsert_by_key(
    existing: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all ``updates`` plus the existing rows with other keys. Both inputs must have one row per key."""
    return existing.join(updates, list(key_cols), "left_anti").unionByName(updates)


def merge_writes(
    snapshot: DataFrame,
    log: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the same rows as :func:`merge_on_read`, shuffling each side exactly once regardless of size."""
    value_struct = F.struct(
        *[name for name in snapshot.columns if name not in key_cols]
    )

    def sort_key(row: Column) -> Column:
        return F.struct(*[row[name].alias(name) for name in order_cols])

    existing = snapshot.groupBy(*key_cols).agg(
        F.collect_list(value_struct).alias("held")
    )
    updates = latest_by_key(log, key_cols, order_cols).select(
        *key_cols, value_struct.alias("written")
    )
    retained_rows = F.filter(
        "held",
        lambda existing_row: sort_key(existing_row) >= sort_key(F.col("written")),
    )
    merged_rows = F.when(F.size(retained_rows) > 0, retained_rows).otherwise(
        F.array("written")
    )
    return (
        existing.join(updates, list(key_cols), "full")
        .select(*key_cols, F.inline(merged_rows))
        .select(snapshot.columns)
    )


def merge_on_read(
    snapshot: DataFrame,
    log: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    candidate_filter: Column | None = None,
    log_wins_ties: bool = False,
) -> DataFrame:
    """Return the latest row for each key from a snapshot, which has one row per key, and a log of writes.

    Each side drops its superseded rows with an anti join, so any filter is pushed down to the snapshot scan.
    The snapshot is only joined to the log's keys, so it is never shuffled if Spark finds the log small enough
    to broadcast. ``candidate_filter`` can narrow down the snapshot rows that might supersede a write.
    """
    sort_key = F.struct(*order_cols)
    update_sort_key = F.col("rival_place")

    def prefix_keys(prefix: str) -> list[Column]:
        return [F.col(name).alias(f"{prefix}_{name}") for name in key_cols]

    def keys_match(*prefixes: str) -> list[Column]:
        return [
            F.col(name) == F.col(f"{prefix}_{name}")
            for prefix in prefixes
            for name in key_cols
        ]

    updates = latest_by_key(log, key_cols, order_cols)
    update_keys = updates.select(*prefix_keys("rival"), sort_key.alias("rival_place"))
    is_overwritten = (
        update_sort_key >= sort_key if log_wins_ties else update_sort_key > sort_key
    )
    retained_rows = snapshot.join(
        update_keys, [*keys_match("rival"), is_overwritten], "left_anti"
    )

    candidates = (
        snapshot if candidate_filter is None else snapshot.filter(candidate_filter)
    )
    superseding_rows = candidates.join(
        update_keys, [*keys_match("rival"), ~is_overwritten]
    )
    # Joining on both copies of the key lets Spark push a key filter down to both of these scans.
    stale_update_keys = superseding_rows.select(
        *prefix_keys("stored"), *update_keys.columns
    )
    return retained_rows.unionByName(
        updates.join(stale_update_keys, keys_match("stored", "rival"), "left_anti")
    )
