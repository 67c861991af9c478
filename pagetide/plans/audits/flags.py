"""Consistency checks for the bot flag, which determines the report a page is counted in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.sources.page_events import load_events, deduplicate_events

_BOT_GROUP = "bot"


def bot_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users marked as bots by flag or group on any event who also have events with a false or null flag."""
    is_bot = F.col("user_is_bot")
    in_bot_group = (
        F.array_contains("user_groups", _BOT_GROUP)
        .eqNullSafe(True)
        .alias("in_bot_group")
    )
    return (
        deduplicate_events(
            load_events(spark, data_dir).dropna(subset="user_id"),
            "user_id",
            is_bot,
            in_bot_group,
        )
        .groupBy("user_id")
        .agg(
            F.bool_or("in_bot_group").alias("in_bot_group"),
            F.count_if(is_bot).alias("pages_as_bot"),
            F.count_if(~is_bot).alias("pages_as_non_bot"),
            F.count_if(is_bot.isNull()).alias("pages_without_flag"),
        )
        .filter(F.col("in_bot_group") | (F.col("pages_as_bot") > 0))
        .filter(F.col("pages_as_non_bot") + F.col("pages_without_flag") > 0)
    )
