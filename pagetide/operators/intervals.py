"""Point-in-interval range joins that avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import timestamp_literal
from pagetide.operators.ordered import add_window_columns
from pagetide.operators.skew import salted_join

# Cells are 2**bits microseconds wide: about 18 minutes, 19 hours, 51 days, 9 years, and so on.
_CELL_BITS = (30, 36, 42, 48, 54, 60)
_MAX_CELLS_PER_RANGE = 64


def join_ranges(
    df: DataFrame, time_col: str, ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each row to every range for which ``start_col <= time_col <= end_col``.

    Time is binned into grids of several resolutions. Each range is exploded into its cells in the finest
    grid where it spans at most 64, and each row into one cell per grid in use. The result is an equi-join,
    so neither side needs to be small, and a range of centuries has the same bounded fan-out as one of
    hours. Reversed ranges and ranges with a null bound match nothing.
    """
    candidate_grids = [
        F.when(
            _cell_index(end_col, F.lit(bits)) - _cell_index(start_col, F.lit(bits))
            < _MAX_CELLS_PER_RANGE,
            bits,
        )
        for bits in _CELL_BITS
    ]
    ranges_with_grid = ranges.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "grid", F.coalesce(*candidate_grids)
    )
    grids, min_start, max_end = ranges_with_grid.agg(
        F.collect_set("grid"),
        F.unix_micros(F.min(start_col)),
        F.unix_micros(F.max(end_col)),
    ).first()

    grid = F.col("grid")
    range_cells = ranges_with_grid.withColumn(
        "cell",
        F.explode(F.sequence(_cell_index(start_col, grid), _cell_index(end_col, grid))),
    )
    row_cells = (
        df.filter(
            F.col(time_col).between(
                timestamp_literal(min_start), timestamp_literal(max_end)
            )
        )
        .withColumn("grid", F.explode(F.lit(grids).cast("array<int>")))
        .withColumn("cell", _cell_index(time_col, grid))
    )
    candidates = salted_join(row_cells, range_cells, ["grid", "cell"])
    return candidates.filter(
        F.col(time_col).between(F.col(start_col), F.col(end_col))
    ).drop("grid", "cell")


def split_into_disjoint_intervals(
    ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Split the timeline at every range boundary into closed intervals from ``start_col`` to ``end_col``.

    The intervals are disjoint, and each lies entirely inside or outside any given range. Rows can therefore be
    pre-aggregated per interval before being joined to the ranges. Reversed ranges and ranges with a null
    bound are ignored.
    """
    bounds = F.array(F.unix_micros(start_col), F.unix_micros(end_col) + 1)
    split_points = (
        ranges.filter(F.col(start_col) <= F.col(end_col))
        .select(F.explode(bounds).alias("cut"))
        .distinct()
    )
    ordered_points = add_window_columns(
        split_points.withColumn("timeline", F.lit(0)), ["timeline"], ["cut"]
    )
    return ordered_points.filter(F.col("position") > 1).select(
        F.timestamp_micros("previous.cut").alias(start_col),
        F.timestamp_micros(F.col("cut") - 1).alias(end_col),
    )


def _cell_index(time_col: str, bits: Column) -> Column:
    return F.call_function("shiftright", F.unix_micros(time_col), bits)
