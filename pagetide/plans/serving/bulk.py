"""Batch queries that process all logged lookups or saved time ranges in a single job.

Both sides of a join can be skewed: a hot key can dominate the request log, and one bot can own many of the pages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.decoding.records import load_records
from pagetide.operators.intervals import join_ranges, split_into_disjoint_intervals
from pagetide.operators.ordered import add_window_columns
from pagetide.operators.skew import salted_join
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import materialize
from pagetide.sources.serving import DOMAIN_PAGES


def bulk_pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested user's pages and request count, or one row with null page columns if they have none."""
    request_counts = (
        _load_lookup_requests(spark, data_dir, "user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("requests"))
    )
    pages = load_table(spark, data_dir, "domain_pages").filter(
        F.col("user_id").isNotNull()
    )
    pages = pages.select(
        "user_id", "domain", "page_id", F.col("page_title").alias("page_name")
    )

    matched = salted_join(pages, request_counts, ["user_id"]).withColumn(
        "is_found", F.lit(True)
    )
    unmatched = request_counts.join(
        pages.select("user_id").distinct(), "user_id", "left_anti"
    )
    results = matched.unionByName(
        unmatched.withColumn("is_found", F.lit(False)), allowMissingColumns=True
    )
    return results.select(*pages.columns, "is_found", "requests")


def bulk_domain_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current page count for each domain lookup, or 0 for an unknown domain."""
    counts = load_table(spark, data_dir, "domain_pages").groupBy("domain").count()
    requests = _load_lookup_requests(spark, data_dir, "domain").select(
        "request_id", "domain"
    )
    return salted_join(requests, counts, ["domain"], "left").select(
        "request_id", "domain", F.coalesce("count", F.lit(0)).alias("number_of_pages")
    )


def bulk_page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and the first matching page in domain order for each page id lookup."""
    requests = _load_lookup_requests(spark, data_dir, "page_id").select(
        "request_id", "page_id"
    )
    pages = load_table(spark, data_dir, "domain_pages").select(
        "page_id", "domain", "page_title"
    )
    matches = (
        salted_join(pages, requests.select("page_id").distinct(), ["page_id"])
        .groupBy("page_id")
        .agg(
            F.count("*").alias("matches"),
            F.min(F.struct("domain", "page_title")).alias("lowest"),
        )
    )
    return salted_join(requests, matches, ["page_id"], "left").select(
        "request_id",
        "page_id",
        F.coalesce("matches", F.lit(0)).alias("match_count"),
        "lowest.*",
    )


def bulk_users_in_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count and the first and last creation times per user for each saved time range.

    Pages are pre-aggregated over disjoint intervals to avoid duplicating each page for every range that contains it.
    """
    pages = load_table(spark, data_dir, "domain_pages").select(
        "domain", "page_id", "user_id", "created_at"
    )
    ranges = load_table(spark, data_dir, "range_requests")
    bounds = "start_date", "end_date"
    interval_counts = (
        join_ranges(
            pages, "created_at", split_into_disjoint_intervals(ranges, *bounds), *bounds
        )
        .groupBy("start_date", "user_id")
        .agg(
            F.count("*").alias("pages"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
        .drop("start_date")
    )
    return (
        join_ranges(materialize(interval_counts, "stretches"), "first", ranges, *bounds)
        .groupBy("range_id", "user_id")
        .agg(
            F.sum("pages").alias("number_of_pages"),
            F.min("first").alias("first_created_at"),
            F.max("last").alias("last_created_at"),
        )
    )


def domain_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count for each domain lookup as of its request time.

    Stored pages count from the beginning, and other pages from their earliest message. Additions and lookups
    are unioned into one timeline per domain, so a running total resolves all lookups without a join.
    """
    key_columns = DOMAIN_PAGES.key.names
    stored_pages = load_table(spark, data_dir, "domain_pages").select(key_columns)
    streamed_pages = (
        load_records(spark, data_dir, key_columns)
        .dropna(subset=key_columns)
        .select(*key_columns, "msg_time")
    )
    is_stored = F.bool_or(F.col("msg_time").isNull())
    additions = (
        stored_pages.unionByName(streamed_pages, allowMissingColumns=True)
        .groupBy(key_columns)
        .agg(F.when(~is_stored, F.min("msg_time")).alias("moment"))
        .groupBy("domain", "moment")
        .agg(F.count("*").alias("added"))
    )
    requests = _load_lookup_requests(spark, data_dir, "domain").withColumnRenamed(
        "requested_at", "moment"
    )
    timeline = additions.unionByName(
        requests.withColumn("added", F.lit(0)), allowMissingColumns=True
    )

    # Nulls sort first: stored pages precede all other rows, and an addition precedes a lookup with the same timestamp.
    running_totals = add_window_columns(
        materialize(timeline, "timeline"),
        ["domain"],
        ["moment", "request_id"],
        weight="added",
    )
    return running_totals.filter(F.col("request_id").isNotNull()).select(
        "request_id",
        "domain",
        F.col("moment").alias("requested_at"),
        F.col("position").alias("number_of_pages"),
    )


def _load_lookup_requests(
    spark: SparkSession, data_dir: str, lookup_column: str
) -> DataFrame:
    """Load the logged requests for ``lookup_column``, aliasing the lookup value to that column name."""
    requests = load_table(spark, data_dir, "lookup_requests").filter(
        F.col("lookup_by") == lookup_column
    )
    return requests.select(
        "request_id", "requested_at", F.col("lookup_value").alias(lookup_column)
    )
