"""Data quality audits for serving table anomalies that make reports and lookups misleading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.ordered import add_window_columns
from pagetide.sources.data_folder import load_table
from pagetide.sources.serving import CREATED_PAGES, DOMAIN_PAGES, FOR_USER


def serving_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that are inconsistent across the three serving tables, with one row per ``issue``.

    Every join uses the full primary key of the right-hand table, so there is no fan-out.
    """
    page_key_columns = DOMAIN_PAGES.key.names
    created_pages = load_table(spark, data_dir, "created_pages")
    domain_pages = load_table(spark, data_dir, "domain_pages")
    user_pages = load_table(spark, data_dir, "for_user").select(
        *FOR_USER.key.names, F.struct("page_title").alias("by_user")
    )

    created_page_keys = created_pages.select(DOMAIN_PAGES.match_key).distinct()
    missing_from_domain_pages = created_page_keys.join(
        domain_pages, DOMAIN_PAGES.match_key, "left_anti"
    )
    missing_from_created_pages = domain_pages.dropna(subset="created_at").join(
        created_pages, CREATED_PAGES.match_key, "left_anti"
    )
    joined = domain_pages.dropna(subset=FOR_USER.key.names).join(
        user_pages, FOR_USER.match_key, "left"
    )
    user_issue = F.when(F.col("by_user").isNull(), "not_in_for_user").when(
        ~F.col("page_title").eqNullSafe(F.col("by_user.page_title")), "title_differs"
    )
    return (
        missing_from_domain_pages.select(
            F.lit("not_in_domain_pages").alias("issue"), *page_key_columns
        )
        .unionByName(
            missing_from_created_pages.select(
                F.lit("not_in_created_pages").alias("issue"), *page_key_columns
            )
        )
        .unionByName(
            joined.select(user_issue.alias("issue"), *page_key_columns).dropna(
                subset="issue"
            )
        )
    )


def ambiguous_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page ids used in multiple domains, where a lookup by id returns only one of the pages.

    The primary key allows one row per id and domain, which bounds the size of the collected arrays.
    """
    return (
        load_table(spark, data_dir, "domain_pages")
        .groupBy("page_id")
        .agg(
            F.count("*").alias("domain_count"),
            F.sort_array(F.collect_list("domain")).alias("domains"),
            F.size(F.collect_set("page_title")).cast("bigint").alias("distinct_titles"),
        )
        .filter(F.col("domain_count") > 1)
    )


def page_creation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of pages with multiple creation times; ``recency`` is 1 for the latest."""
    creations = load_table(spark, data_dir, "created_pages").select(
        CREATED_PAGES.columns
    )
    ranked = add_window_columns(creations, DOMAIN_PAGES.match_key, ["created_at"])
    return ranked.filter(F.col("group_size") > 1).select(
        *CREATED_PAGES.columns,
        (F.col("group_size") - F.col("position") + 1).cast("int").alias("recency"),
        F.col("previous.created_at").alias("previous_created_at"),
    )


def domain_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains that differ from a more common one only by case or surrounding spaces, splitting its counts."""
    counts = (
        load_table(spark, data_dir, "domain_pages")
        .groupBy("domain")
        .agg(F.count("*").alias("number_of_pages"))
    )
    spellings = counts.withColumn("plain", F.lower(F.trim("domain")))
    canonical = spellings.groupBy("plain").agg(
        F.min_by("domain", F.struct(-F.col("number_of_pages"), "domain")).alias(
            "usual_spelling"
        ),
        F.sum("number_of_pages").alias("pages_in_any_spelling"),
    )
    return (
        spellings.join(canonical, "plain")
        .filter(F.col("domain") != F.col("usual_spelling"))
        .drop("plain")
    )
