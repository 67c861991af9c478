"""Activity by domain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.functions.times import DAY, HOUR, to_utc_date, truncate_to_hour
from pagetide.operators.ordered import top_per_group
from pagetide.operators.overlap import count_shared_members
from pagetide.sources.data_folder import load_table


def count_hourly_pages_and_bot_pages(created_pages: DataFrame) -> DataFrame:
    """Compute ``number_of_pages`` and ``created_by_bots`` per ``domain`` and ``hour_start``."""
    return created_pages.groupBy(
        "domain", truncate_to_hour("created_at").alias("hour_start")
    ).agg(
        F.count("*").alias("number_of_pages"),
        F.count_if("user_is_bot").alias("created_by_bots"),
    )


def domain_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new pages by domain and day, split by bot flag. A null domain or day marks that dimension's total."""
    is_bot = F.col("user_is_bot")
    pages = load_table(spark, data_dir, "created_pages").withColumn(
        "created_date", to_utc_date("created_at")
    )
    daily_counts = pages.groupBy("domain", "created_date").agg(
        F.count("*").alias("number_of_pages"),
        F.count_if(is_bot).alias("by_bots"),
        F.count_if(~is_bot).alias("by_non_bots"),
        F.count_if(is_bot.isNull()).alias("by_unknown"),
    )
    # The cube expands each input row into four, so run it on the pre-aggregated daily counts.
    return daily_counts.cube("domain", "created_date").agg(
        *[F.sum(name).alias(name) for name in daily_counts.columns[2:]]
    )


def hourly_domain_spikes(
    spark: SparkSession, data_dir: str, min_pages: int = 10, factor: int = 4
) -> DataFrame:
    """Find hours when a domain's page count reached ``factor`` times its hourly mean over the previous 24 hours.

    Excludes hours below ``min_pages`` and the table's first day, which lacks a full lookback window.
    """
    pages = load_table(spark, data_dir, "created_pages")
    first_hour = pages.agg(truncate_to_hour(F.min("created_at"))).scalar()
    # The window has one row per domain and hour, regardless of page volume.
    lookback_window = Window.partitionBy("domain").orderBy(F.unix_seconds("hour_start"))
    lookback_window = lookback_window.rangeBetween(-int(DAY.total_seconds()), -1)
    page_count = F.col("number_of_pages")
    previous_day_count = F.col("previous_day_pages")
    return (
        count_hourly_pages_and_bot_pages(pages)
        .withColumn(
            "previous_day_pages",
            F.coalesce(F.sum(page_count).over(lookback_window), F.lit(0)),
        )
        .filter(F.col("hour_start") >= first_hour + DAY)
        .filter(
            (page_count >= min_pages)
            & (page_count * (DAY // HOUR) >= factor * previous_day_count)
        )
        .select(
            "domain", "hour_start", page_count, previous_day_count, "created_by_bots"
        )
    )


def top_users_per_domain(
    spark: SparkSession, data_dir: str, size: int = defaults.LEADERBOARD_SIZE
) -> DataFrame:
    """Return each domain's top creators by page count, with their latest name and share of its pages."""
    pages = load_table(spark, data_dir, "domain_pages")
    domain_totals = pages.groupBy("domain").agg(F.count("*").alias("domain_pages"))
    user_counts = (
        pages.dropna(subset="user_id")
        .groupBy("domain", "user_id")
        .agg(F.count("*").alias("number_of_pages"))
    )
    top_users = top_per_group(
        user_counts, ["domain"], [F.desc("number_of_pages"), F.asc("user_id")], size
    )

    latest_name_sort_key = F.struct(-F.unix_micros("created_at"), "user_text")
    latest_names = (
        load_table(spark, data_dir, "for_user")
        .dropna(subset="user_text")
        .groupBy("user_id")
        .agg(F.min(latest_name_sort_key)["user_text"].alias("user_name"))
    )
    return (
        top_users.join(domain_totals, "domain")
        .join(latest_names, "user_id", "left")
        .select(
            "domain",
            F.col("rank").alias("user_rank"),
            "user_id",
            "user_name",
            "number_of_pages",
            (F.col("number_of_pages") / F.col("domain_pages")).alias("domain_share"),
        )
    )


def domain_creator_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared creator count and Jaccard similarity for each pair of overlapping domains."""
    creators = (
        load_table(spark, data_dir, "domain_pages")
        .select("user_id", "domain")
        .dropna()
        .distinct()
    )
    creator_counts = creators.groupBy("domain").count()
    union_size = F.col("creators_a") + F.col("creators_b") - F.col("shared_creators")
    return (
        count_shared_members(creators, "user_id", "domain")
        .toDF("domain_a", "domain_b", "shared_creators")
        .join(creator_counts.toDF("domain_a", "creators_a"), "domain_a")
        .join(creator_counts.toDF("domain_b", "creators_b"), "domain_b")
        .select("domain_a", "domain_b", "shared_creators", "creators_a", "creators_b")
        .withColumn("overlap_share", F.col("shared_creators") / union_size)
    )
