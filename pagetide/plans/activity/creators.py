"""Activity by creator, computed from the per-user page creation table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.times import MINUTE, to_utc_date, floor_timestamp
from pagetide.operators.graphs import connected_components
from pagetide.operators.ordered import add_window_columns
from pagetide.operators.skew import salted_join
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import materialize


def creator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention, assigning users to cohorts by the date of their first page."""
    user_pages = load_table(spark, data_dir, "for_user")
    # In both windows, each partition has at most one row per calendar day.
    active_days = user_pages.select(
        "user_id", to_utc_date("created_at").alias("day")
    ).distinct()
    cohorts = active_days.withColumn(
        "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
    )
    active_counts = cohorts.groupBy(
        "cohort_date", F.datediff("day", "cohort_date").alias("days_later")
    ).agg(F.count("*").alias("active_users"))
    # Every user in a cohort is active on its first day, so the maximum is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return active_counts.select(
        "cohort_date", "days_later", cohort_users.alias("cohort_users"), "active_users"
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def creation_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's page creations. Inactivity of at least ``gap_minutes`` starts a new session.

    Such a gap cannot fall within a time bucket of the same length, so rows are pre-aggregated by user and
    bucket. With the default gap, the windows process two rows per hour even for a continuously active bot.
    """
    gap = gap_minutes * MINUTE
    time_buckets = (
        load_table(spark, data_dir, "for_user")
        .groupBy("user_id", floor_timestamp("created_at", gap))
        .agg(
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
            F.count("*").alias("pages"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_new_session = F.col("first") >= F.lag("last").over(user_window) + gap
    return (
        time_buckets.withColumn("follows_pause", is_new_session)
        .withColumn(
            "session_no",
            (F.count_if("follows_pause").over(user_window) + 1).cast("int"),
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("pages").alias("number_of_pages"),
        )
    )


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of user names. Reverting to an earlier name starts a new validity period.

    A period runs from one name change to the next; its page count is the difference in their row positions.
    """
    user_pages = load_table(spark, data_dir, "for_user").select(
        "user_id", "created_at", "page_id", "user_text"
    )
    numbered_pages = add_window_columns(
        user_pages.dropna(subset="user_text"),
        ["user_id"],
        ["created_at", "page_id"],
        carry=["user_text"],
    )
    reverse_position = F.col("group_size") - F.col("position") + 1
    name_changes = numbered_pages.filter(
        ~F.col("user_text").eqNullSafe(F.col("previous.user_text"))
    ).select("user_id", "created_at", "user_text", reverse_position.alias("rows_left"))
    # Ordering by rows_left is reverse chronological, so "previous" holds the next name change.
    periods = add_window_columns(
        materialize(name_changes, "name-changes"),
        ["user_id"],
        ["rows_left"],
        carry=["created_at"],
    )
    return periods.select(
        "user_id",
        reverse_position.cast("int").alias("period_no"),
        F.col("user_text").alias("user_name"),
        F.col("created_at").alias("valid_from"),
        F.col("previous.created_at").alias("valid_to"),
        (F.col("rows_left") - F.coalesce("previous.rows_left", F.lit(0))).alias(
            "number_of_pages"
        ),
    )


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids into connected components linked by shared user names.

    A group is identified by its lowest user id. Each name is owned by the lowest id that used it, and
    the other ids link only to that owner, so a name shared by n ids produces n - 1 edges.
    """
    user_names = materialize(
        load_table(spark, data_dir, "for_user")
        .select("user_id", "user_text")
        .distinct(),
        "names",
    )
    named_users = user_names.dropna(subset="user_text")
    name_owners = named_users.groupBy("user_text").agg(
        F.min("user_id").alias("owner"), F.count("*").alias("bearers")
    )
    shared_names = salted_join(
        named_users, name_owners.filter(F.col("bearers") > 1), ["user_text"]
    )
    edges = (
        shared_names.filter(F.col("user_id") != F.col("owner"))
        .select("owner", "user_id")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("user_id", "component")

    users = (
        user_names.select("user_id", F.lit(0).alias("names_owned"))
        .union(name_owners.select("owner", F.lit(1)))
        .groupBy("user_id")
        .agg(F.sum("names_owned").alias("names_owned"))
    )
    members = users.join(components, "user_id", "left").withColumn(
        "component", F.coalesce("component", "user_id")
    )
    members = materialize(members, "members")
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_ids"),
        F.sum("names_owned").alias("group_names"),
    )
    return salted_join(members, groups, ["component"]).select(
        "user_id", "group_id", "group_ids", "group_names"
    )
