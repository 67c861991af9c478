"""Hit rates for client lookups against the serving tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.times import to_utc_date
from pagetide.sources.data_folder import load_table

_LOOKUP_COLUMNS = ["user_id", "page_id", "domain"]


def lookup_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of requests that match a current page, per lookup type and day.

    ``near_misses`` match only after lowercasing, trimming spaces and quotes, and removing leading zeros.
    They measure the potential gain from normalizing input. Both sides are reduced to distinct values
    before the join, so popular values do not cause skew.
    """
    requests = load_table(spark, data_dir, "lookup_requests")
    request_counts = requests.groupBy(
        "lookup_by", to_utc_date("requested_at").alias("request_date"), "lookup_value"
    ).count()
    known_values = (
        load_table(spark, data_dir, "domain_pages")
        .unpivot([], _LOOKUP_COLUMNS, "lookup_by", "value")
        .distinct()
    )

    def add_match_flag(df: DataFrame, value_col: str, flag_col: str) -> DataFrame:
        lookup_df = known_values.select(
            "lookup_by", F.col("value").alias(value_col), F.lit(True).alias(flag_col)
        )
        return df.join(lookup_df, [value_col, "lookup_by"], "left").fillna(
            {flag_col: False}
        )

    def count_requests_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    flagged_requests = add_match_flag(request_counts, "lookup_value", "is_hit")
    return (
        add_match_flag(
            flagged_requests.withColumn(
                "tidied", _normalize_lookup_value(F.col("lookup_value"))
            ),
            "tidied",
            "is_near",
        )
        .groupBy("lookup_by", "request_date")
        .agg(
            F.sum("count").alias("requests"),
            count_requests_where(F.col("is_hit")).alias("hits"),
            count_requests_where(F.col("is_near") & ~F.col("is_hit")).alias(
                "near_misses"
            ),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("requests"))
    )


def _normalize_lookup_value(value: Column) -> Column:
    return F.regexp_replace(F.lower(F.btrim(value, F.lit(" '\""))), r"\A0+(?=\d)", "")
