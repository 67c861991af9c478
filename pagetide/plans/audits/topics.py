"""Audits of message volume, redelivery and ingestion lag in the input and processed topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.decoding.records import load_records
from pagetide.functions.periods import REPORT_DELAY
from pagetide.functions.times import HOUR, to_utc_date, truncate_to_hour
from pagetide.operators.ordered import add_window_columns
from pagetide.operators.repeats import aggregate_with_duplicate_counts
from pagetide.schemas import MESSAGE_METADATA_SCHEMA
from pagetide.sources.data_folder import input_topic, processed_topic
from pagetide.sources.folders import materialize
from pagetide.sources.serving import CREATED_PAGES


def topic_redelivery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily message volume and the rate of exact duplicate payloads per topic and partition.

    Payloads are compared by SHA-256 digest to avoid shuffling the payloads themselves.
    """
    input_messages = (
        input_topic(spark, data_dir)
        .read(spark)
        .withColumn("topic_name", F.lit("input"))
    )
    processed_messages = (
        processed_topic(spark, data_dir)
        .read(spark)
        .withColumn("topic_name", F.lit("processed"))
    )
    messages = input_messages.unionByName(processed_messages).select(
        "topic_name",
        "msg_partition",
        to_utc_date("msg_time").alias("msg_date"),
        F.struct(*MESSAGE_METADATA_SCHEMA.names).alias("arrival"),
        F.coalesce(F.length("msg_value"), F.lit(0)).alias("size"),
        F.concat(
            F.col("topic_name").cast("binary"), F.unhex(F.sha2("msg_value", 256))
        ).alias("content"),
    )
    daily_stats = aggregate_with_duplicate_counts(
        messages,
        groups=["topic_name", "msg_partition", "msg_date"],
        identity="content",
        order=["arrival"],
        messages=F.count("*"),
        value_bytes=F.sum("size"),
    )
    return daily_stats.withColumn("repeat_share", F.col("repeats") / F.col("messages"))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag statistics per arrival hour, including exact percentiles.

    ``late_records`` exceeded the report delay; ``early_records`` arrived before their event time.
    Percentiles come from a cumulative histogram of lags, so no task has to hold a full hour of records.
    """
    lag = F.col("lag_ms")
    record_count = F.col("records")
    histogram = (
        load_records(spark, data_dir, ["created_at"])
        .dropna(subset="created_at")
        .groupBy(
            truncate_to_hour("msg_time").alias("arrival_hour"),
            (F.unix_millis("msg_time") - F.unix_millis("created_at")).alias("lag_ms"),
        )
        .agg(F.count("*").alias("records"))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("position") >= percent * F.col("group_size"), lag)
        )

    cumulative = add_window_columns(
        materialize(histogram, "lags"), ["arrival_hour"], ["lag_ms"], weight="records"
    )
    return cumulative.groupBy("arrival_hour").agg(
        F.sum(record_count).alias("record_count"),
        percentile(50).alias("p50_lag_ms"),
        percentile(95).alias("p95_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
        F.sum(
            F.when(lag > REPORT_DELAY.total_seconds() * 1000, record_count).otherwise(0)
        ).alias("late_records"),
        F.sum(F.when(lag < 0, record_count).otherwise(0)).alias("early_records"),
    )


def hourly_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's completeness when a report first fully covered it, and when its count last increased.

    Creations are deduplicated to their earliest message, so unlike the lag audit this is unaffected by redeliveries.
    """
    key_columns = CREATED_PAGES.key.names
    first_reported_at = truncate_to_hour("created_at") + HOUR + REPORT_DELAY
    return (
        load_records(spark, data_dir, key_columns)
        .dropna(subset=key_columns)
        .groupBy(key_columns)
        .agg(F.min("msg_time").alias("known_at"))
        .groupBy(truncate_to_hour("created_at").alias("hour_start"))
        .agg(
            F.count_if(F.col("known_at") <= first_reported_at).alias(
                "first_reported_pages"
            ),
            F.count("*").alias("final_pages"),
            F.max("known_at").alias("settled_at"),
        )
        .withColumn(
            "completeness", F.col("first_reported_pages") / F.col("final_pages")
        )
    )
