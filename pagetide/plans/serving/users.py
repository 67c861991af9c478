"""Reports on users and the pages they created in a period.

Two reports collect all of a user's pages into one row. Each has a paginated variant that splits the
list across rows of bounded size. Use that variant when a bot may have millions of pages.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.functions.periods import Period
from pagetide.operators.ordered import collect_paginated_lists, collect_ordered_lists
from pagetide.operators.skew import join_nulls_equal
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import materialize

# A renamed user is counted separately under each name, and a null name forms its own group.
USER_COLUMNS = ["user_id", "user_name"]

_PART_SIZE = 1000
_TITLE_ORDER = ["created_at", "page_id"]
_PAGE_ORDER = ["created_at", "page_id", "domain"]


def pages_per_named_user(
    user_pages: DataFrame, *extra_group_columns: Column
) -> DataFrame:
    """Compute ``number_of_pages`` grouped by ``user_id``, ``user_name`` and ``extra_group_columns``."""
    grouped = user_pages.groupBy(
        "user_id", F.col("user_text").alias("user_name"), *extra_group_columns
    )
    return grouped.agg(F.count("*").alias("number_of_pages"))


def board_order() -> list[Column]:
    """Return the leaderboard sort order: page count descending, then user id and name ascending, nulls first."""
    return [F.desc("number_of_pages"), F.asc("user_id"), F.asc_nulls_first("user_name")]


def get_top_users(user_pages: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` users, identified by id and name, in leaderboard order."""
    return pages_per_named_user(user_pages).orderBy(*board_order()).limit(size)


def get_top_users_in_period(
    period: Period, user_pages: DataFrame, size: int
) -> DataFrame:
    """Return the top users by page count in a period, with the period bounds and all their page titles."""
    pages = _get_top_user_pages(period.select(user_pages), size)
    return collect_ordered_lists(
        pages, USER_COLUMNS, _TITLE_ORDER, F.col("page_title")
    ).select(*USER_COLUMNS, *_period_bound_columns(period), *_full_list_columns())


def top_users(
    spark: SparkSession,
    data_dir: str,
    request_time: datetime = defaults.REQUEST_TIME,
    clock_offset_hours: float = defaults.CLOCK_OFFSET_HOURS,
    size: int = defaults.LEADERBOARD_SIZE,
    aligned: bool = False,
) -> DataFrame:
    """Return the top users by page count in the report window, including bots, with all their page titles.

    ``aligned`` aligns the window to hour boundaries.
    """
    period = Period.look_back(request_time, clock_offset_hours, aligned)
    return get_top_users_in_period(
        period, load_table(spark, data_dir, "for_user"), size
    )


def top_users_paged(
    spark: SparkSession,
    data_dir: str,
    request_time: datetime = defaults.REQUEST_TIME,
    clock_offset_hours: float = defaults.CLOCK_OFFSET_HOURS,
    size: int = defaults.LEADERBOARD_SIZE,
    part_size: int = _PART_SIZE,
    aligned: bool = False,
) -> DataFrame:
    """Return the top users with their page titles, paginated into numbered parts of at most ``part_size``."""
    period = Period.look_back(request_time, clock_offset_hours, aligned)
    pages = _get_top_user_pages(
        period.select(load_table(spark, data_dir, "for_user")), size
    )
    return collect_paginated_lists(
        pages, USER_COLUMNS, _TITLE_ORDER, F.col("page_title"), part_size
    ).select(*USER_COLUMNS, *_period_bound_columns(period), *_paginated_list_columns())


def users_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = defaults.RANGE_START,
    end: datetime = defaults.RANGE_END,
) -> DataFrame:
    """Return the current pages created between ``start`` and ``end``, grouped by user.

    Both bounds are inclusive. Pages with a null user id form one group.
    """
    pages = Period.between(start, end).select(
        load_table(spark, data_dir, "domain_pages")
    )
    page_lists = collect_ordered_lists(
        pages, ["user_id"], _PAGE_ORDER, F.struct("page_id", "page_title")
    )
    return page_lists.select("user_id", *_full_list_columns())


def users_in_range_paged(
    spark: SparkSession,
    data_dir: str,
    start: datetime = defaults.RANGE_START,
    end: datetime = defaults.RANGE_END,
    part_size: int = _PART_SIZE,
) -> DataFrame:
    """Return a time range's active users with their pages, paginated into numbered parts of at most ``part_size``."""
    pages = Period.between(start, end).select(
        load_table(spark, data_dir, "domain_pages")
    )
    page_lists = collect_paginated_lists(
        pages, ["user_id"], _PAGE_ORDER, F.struct("page_id", "page_title"), part_size
    )
    return page_lists.select("user_id", *_paginated_list_columns())


def named_users_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = defaults.RANGE_START,
    end: datetime = defaults.RANGE_END,
) -> DataFrame:
    """Return the id, name and page count of each user who created a page between ``start`` and ``end`` inclusive."""
    return pages_per_named_user(
        Period.between(start, end).select(load_table(spark, data_dir, "for_user"))
    )


def _get_top_user_pages(user_pages: DataFrame, size: int) -> DataFrame:
    """Return the top users' pages. Ranking on counts first avoids shuffling other users' titles."""
    top_user_keys = get_top_users(user_pages, size).select(USER_COLUMNS)
    pages = user_pages.withColumnRenamed("user_text", "user_name").select(
        *USER_COLUMNS, *_TITLE_ORDER, "page_title"
    )
    # The limit bounds the size of top_user_keys, so Spark broadcasts it if the limit is small enough.
    return materialize(
        join_nulls_equal(pages, top_user_keys, USER_COLUMNS, "left_semi"),
        "winning-pages",
    )


def _period_bound_columns(period: Period) -> list[Column]:
    return [
        F.lit(f"{period.start:%Y-%m-%d %H:%M:%S}").alias("start_time"),
        F.lit(f"{period.end:%Y-%m-%d %H:%M:%S}").alias("end_time"),
    ]


def _full_list_columns() -> list[Column]:
    return [
        F.col("items").alias("pages"),
        F.size("items").cast("bigint").alias("number_of_pages"),
    ]


def _paginated_list_columns() -> list[Column]:
    return [
        F.col("part_no"),
        F.col("items").alias("pages"),
        F.col("group_size").alias("number_of_pages"),
    ]
