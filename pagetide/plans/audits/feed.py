"""Completeness and data quality checks for the captured feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from pagetide.decoding.feed import (
    DROPPED,
    IGNORED,
    INVALID,
    PUBLISHED,
    classify_lines,
    filter_data_lines,
)
from pagetide.operators.ordered import add_window_columns
from pagetide.operators.repeats import aggregate_with_duplicate_counts
from pagetide.schemas import INT, LONG, STRING, struct_of
from pagetide.sources.data_folder import table_path
from pagetide.sources.feed import read_feed_table
from pagetide.sources.folders import materialize

_EVENT_ID_SCHEMA = struct_of(meta=struct_of(id=STRING))
# Parse the topic as a variant, because parsing it as a string would also accept a number.
_UPSTREAM_POSITION_SCHEMA = struct_of(
    meta=struct_of(topic=VariantType(), partition=INT, offset=LONG)
)


def feed_missed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the inclusive offset ranges in each upstream partition that no connection captured."""
    meta = F.col("body.meta")
    topic = F.when(
        F.schema_of_variant(meta["topic"]) == "STRING", meta["topic"].cast("string")
    )
    partition_cols = ["source_topic", "source_partition"]
    events = classify_lines(
        filter_data_lines(_load_feed(spark, data_dir)), _UPSTREAM_POSITION_SCHEMA
    )
    captured_offsets = (
        events.select(topic, meta["partition"], meta["offset"])
        .toDF(*partition_cols, "offset")
        .dropna()
        .distinct()
    )

    expected_offset = F.col("previous.offset") + 1
    offsets_with_previous = add_window_columns(
        materialize(captured_offsets, "offsets"), partition_cols, ["offset"]
    )
    return offsets_with_previous.filter(expected_offset < F.col("offset")).select(
        *partition_cols,
        expected_offset.alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        F.try_subtract(F.col("offset"), expected_offset).alias("missing_events"),
    )


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each connection's lines by status: ignored, invalid, dropped or published.

    ``replayed_lines`` counts published lines whose event id appeared earlier on any connection.
    """
    lines = classify_lines(_load_feed(spark, data_dir), _EVENT_ID_SCHEMA)
    statuses = (IGNORED, INVALID, DROPPED, PUBLISHED)
    return aggregate_with_duplicate_counts(
        lines.withColumn("event_id", F.col("body.meta.id")),
        groups=["connection_id"],
        identity="event_id",
        order=["line_id"],
        opened_at=F.min("received_at"),
        closed_at=F.max("received_at"),
        line_count=F.count("*"),
        **{
            f"{status}_lines": F.count_if(F.col("kind") == status)
            for status in statuses
        },
    ).withColumnRenamed("repeats", "replayed_lines")


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_table(spark, table_path(spark, data_dir, "feed_lines"))
