"""Point lookups against the table of current pages.

Parameters are always treated as literals and matched exactly: case, whitespace and leading zeros are significant.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.sources.data_folder import load_table


def list_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct domains in which pages were created."""
    return load_table(spark, data_dir, "domain_pages").select("domain").distinct()


def pages_by_user(
    spark: SparkSession, data_dir: str, user_id: str = defaults.USER_ID
) -> DataFrame:
    """Return a user's current pages across all domains. Non-numeric page ids are returned as null."""
    return _lookup_pages(spark, data_dir, "user_id", user_id).select(
        F.col("page_id").try_cast("bigint").alias("page_id"),
        F.col("page_title").alias("page_name"),
    )


def domain_page_count(
    spark: SparkSession, data_dir: str, domain: str = defaults.DOMAIN
) -> DataFrame:
    """Return the page count for a domain, or 0 if the domain is unknown."""
    page_count = _lookup_pages(spark, data_dir, "domain", domain).agg(
        F.count("*").alias("number_of_pages")
    )
    return page_count.select(F.lit(domain).alias("domain"), "number_of_pages")


def page_by_id(
    spark: SparkSession, data_dir: str, page_id: str = defaults.PAGE_ID
) -> DataFrame:
    """Look up a page by id. Ids are unique only within a domain, so the first match in domain order is returned."""
    return (
        _lookup_pages(spark, data_dir, "page_id", page_id)
        .orderBy("domain")
        .limit(1)
        .select("page_id", "page_title")
    )


def _lookup_pages(
    spark: SparkSession, data_dir: str, lookup_column: str, value: str
) -> DataFrame:
    return load_table(spark, data_dir, "domain_pages").filter(
        F.col(lookup_column) == F.lit(value).cast("string")
    )
