"""Skew-tolerant window functions and ordered aggregations.

A window partitioned by a key sorts all of that key's rows in one task. Regular groups are processed
that way here, while hot groups are range-partitioned into slices that are sorted in parallel. Each
slice needs only one summary row to account for the rest of its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.skew import HotKeys, join_nulls_equal
from pagetide.sources.folders import materialize

_SLICE_COLUMN = "slice_no"


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    weight: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add window columns per group, sorted ascending by ``order_by``, which must not have ties.

    Adds ``position``, the 1-based row number; ``group_size``; and ``previous``, a struct of the previous
    row's ``order_by`` and ``carry`` columns, null for the first row. With a ``weight`` column, weights are
    summed instead of counting rows, so ``position`` is a running total. ``df`` is scanned more than once:
    if it is expensive to compute, materialize it or detect the ``hot`` keys on a cheaper DataFrame.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    lag_struct = F.struct(*order_by, *carry)

    def apply_window(subset_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return subset_df.select(
            "*",
            F.lag(lag_struct).over(window).alias("previous"),
            F.sum(row_weight)
            .over(window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("position"),
            F.sum(row_weight)
            .over(Window.partitionBy(*partition_cols))
            .alias("group_size"),
        )

    regular_df, sliced_df = _slice_hot_groups(df, keys, order_by, hot)
    if sliced_df is None:
        return apply_window(regular_df, *keys)

    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    slice_stats = (
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(F.sum(row_weight).alias("size"), F.max(lag_struct).alias("last_row"))
        .select(
            *keys,
            _SLICE_COLUMN,
            F.lag("last_row").over(slice_window).alias("row_before_slice"),
            (F.sum("size").over(slice_window) - F.col("size")).alias(
                "size_before_slice"
            ),
            F.sum("size").over(Window.partitionBy(*keys)).alias("size_of_all_slices"),
            F.count("*").over(Window.partitionBy(*keys)).alias("slice_count"),
        )
    )
    # Safe to broadcast: only a slice's first and last groups can span slices, so at most two rows per slice.
    boundary_stats = F.broadcast(slice_stats.filter(F.col("slice_count") > 1))
    hot_result = join_nulls_equal(
        apply_window(sliced_df, *keys, _SLICE_COLUMN),
        boundary_stats,
        [*keys, _SLICE_COLUMN],
        "left",
    ).select(
        *df.columns,
        F.coalesce("previous", "row_before_slice").alias("previous"),
        (F.col("position") + F.coalesce("size_before_slice", F.lit(0))).alias(
            "position"
        ),
        F.coalesce("size_of_all_slices", "group_size").alias("group_size"),
    )
    return apply_window(regular_df, *keys).unionByName(hot_result)


def collect_sorted_list(item: Column, order_by: Sequence[Column | str]) -> Column:
    """Aggregate ``item`` into a list sorted by ``order_by``, keeping nulls. Use only on groups of bounded size."""
    return F.sort_array(F.collect_list(F.struct(*order_by, item.alias("item"))))["item"]


def collect_ordered_lists(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], item: Column
) -> DataFrame:
    """Return one row per group with its sorted ``items``.

    Hot groups are sorted in slices, which are then concatenated. Each list must still fit within
    the 2 GB row limit; :func:`collect_paginated_lists` has no such limit.
    """
    items = collect_sorted_list(item, order_by).alias("items")
    regular_df, sliced_df = _slice_hot_groups(df, keys, order_by)
    regular_lists = regular_df.groupBy(*keys).agg(items)
    if sliced_df is None:
        return regular_lists
    concatenated_items = F.flatten(
        collect_sorted_list(F.col("items"), [_SLICE_COLUMN])
    ).alias("items")
    return regular_lists.unionByName(
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(items)
        .groupBy(*keys)
        .agg(concatenated_items)
    )


def collect_paginated_lists(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    item: Column,
    part_size: int,
) -> DataFrame:
    """Paginate each group's sorted items by ``part_size``, returning ``part_no``, ``group_size`` and ``items``."""
    if part_size < 1:
        raise ValueError(f"A part must hold at least one item, not {part_size}.")
    part_no = F.ceil(F.col("position") / part_size).alias("part_no")
    numbered_df = add_window_columns(df, keys, order_by)
    return numbered_df.groupBy(*keys, part_no, "group_size").agg(
        collect_sorted_list(item, order_by).alias("items")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default), Spark applies
    the limit in every task before the shuffle, so a hot group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _slice_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: HotKeys | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows tagged with a slice number (None if no key is hot)."""
    if hot is None:
        hot = HotKeys.of(df, keys)
    if not hot:
        return df, None
    slice_count = sum(hot.pieces.values())
    partitioned_df = df.filter(hot.is_hot).repartitionByRange(
        slice_count, *keys, *order_by
    )
    # Range bounds are sampled, so materialize the slices to keep them stable across downstream reads.
    sliced_df = materialize(
        partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
    )
    # Hot groups compress well, so AQE would coalesce the slices without an explicit partition count.
    return df.filter(~hot.is_hot), sliced_df.repartitionById(slice_count, _SLICE_COLUMN)
