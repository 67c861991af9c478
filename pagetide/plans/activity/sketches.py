"""Approximate aggregations using fixed-size mergeable sketches, so large domains cost no more than small ones."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.times import to_utc_date
from pagetide.schemas import BINARY, DATE, LONG, STRING, struct_of
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import create_scratch_folder
from pagetide.sources.page_events import load_events, deduplicate_events
from pagetide.sources.versioned import VersionedTable

CREATOR_SKETCH_SCHEMA = struct_of(
    domain=STRING, created_date=DATE, number_of_pages=LONG, sketch=BINARY
)

# 2**14 registers give a standard error of 0.8% and use at most 16 kB.
_HLL_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# With this many counters per domain, the error in a user's count is below 0.4% of the domain's pages.
_TRACKED_CREATORS = 1000
_COUNT_ERROR = 0.004


def build_creator_sketches(domain_pages: DataFrame) -> DataFrame:
    """Compute the page count and a HyperLogLog sketch of creators per domain and day."""
    return (
        domain_pages.dropna(subset=["user_id", "created_at"])
        .groupBy("domain", to_utc_date("created_at").alias("created_date"))
        .agg(
            F.count("*").alias("number_of_pages"),
            F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_creators(sketches: DataFrame) -> DataFrame:
    """Estimate distinct creators by domain and day. A null domain or day marks that dimension's total."""
    return sketches.cube("domain", "created_date").agg(
        F.sum("number_of_pages").alias("number_of_pages"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("creators"),
    )


def approx_distinct_creators(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a creator sketch per domain and day, then estimate all totals from the stored sketches."""
    table = VersionedTable(
        spark,
        target or create_scratch_folder(spark, "creator-sketches"),
        CREATOR_SKETCH_SCHEMA,
    )
    table.replace(build_creator_sketches(load_table(spark, data_dir, "domain_pages")))
    return estimate_distinct_creators(table.read())


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile size of new pages per domain and bot flag."""
    events = load_events(spark, data_dir).dropna(subset=["domain", "rev_len"])
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "rev_len", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        deduplicate_events(events, "domain", "user_is_bot", "rev_len")
        .groupBy("domain", "user_is_bot")
        .agg(
            F.count("*").alias("number_of_pages"),
            *[
                quantiles[index].alias(f"p{percentile}_bytes")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def approx_heavy_creators(
    spark: SparkSession, data_dir: str, min_share: float = 0.05
) -> DataFrame:
    """Find heavy hitters: users who created at least ``min_share`` of a domain's pages with a non-null user id.

    Runs in one pass with a frequent-items sketch per domain. The threshold is lowered by the sketch's
    error bound, so there are no false negatives, but users just below ``min_share`` may be included.
    """
    if min_share < 3 * _COUNT_ERROR:
        raise ValueError(
            f"Shares under {3 * _COUNT_ERROR:.1%} are lost in the sketch's error."
        )
    threshold = min_share - _COUNT_ERROR
    top_creators = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(math.ceil(2 / threshold)),
        F.lit(_TRACKED_CREATORS),
    )
    return (
        load_table(spark, data_dir, "domain_pages")
        .dropna(subset="user_id")
        .groupBy("domain")
        .agg(top_creators.alias("frequent"), F.count("*").alias("domain_total"))
        .select(
            "domain",
            F.inline("frequent").alias("user_id", "estimated_pages"),
            "domain_total",
        )
        .filter(F.col("estimated_pages") >= threshold * F.col("domain_total"))
    )
