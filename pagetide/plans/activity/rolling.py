"""Six-hour sliding window reports for every hour in the history.

Rows are pre-aggregated by hour, and only those counts are exploded into the six windows that cover them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.functions.periods import report_hours_covering
from pagetide.functions.times import truncate_to_hour
from pagetide.operators.ordered import top_per_group
from pagetide.plans.activity.domains import count_hourly_pages_and_bot_pages
from pagetide.plans.serving.users import USER_COLUMNS, board_order, pages_per_named_user
from pagetide.sources.data_folder import load_table


def rolling_top_users(
    spark: SparkSession, data_dir: str, size: int = defaults.LEADERBOARD_SIZE
) -> DataFrame:
    """Return the user leaderboard as of each report hour."""
    hourly_counts = pages_per_named_user(
        load_table(spark, data_dir, "for_user"),
        truncate_to_hour("created_at").alias("hour_start"),
    )
    window_totals = _sum_per_report_hour(
        hourly_counts, USER_COLUMNS, ["number_of_pages"]
    )
    return top_per_group(window_totals, ["report_hour"], board_order(), size).select(
        "report_hour",
        F.col("rank").alias("user_rank"),
        *USER_COLUMNS,
        "number_of_pages"
    )


def rolling_bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's page count, bot page count and bot share for every report window."""
    hourly_counts = count_hourly_pages_and_bot_pages(
        load_table(spark, data_dir, "created_pages")
    )
    window_totals = _sum_per_report_hour(
        hourly_counts, ["domain"], ["number_of_pages", "created_by_bots"]
    )
    return window_totals.withColumn(
        "bot_share", F.col("created_by_bots") / F.col("number_of_pages")
    )


def _sum_per_report_hour(
    hourly_counts: DataFrame, group_cols: list[str], count_cols: list[str]
) -> DataFrame:
    exploded_df = hourly_counts.withColumn(
        "report_hour", F.explode(report_hours_covering(F.col("hour_start")))
    )
    return exploded_df.groupBy("report_hour", *group_cols).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
