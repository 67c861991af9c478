"""Readers for the archive of decoded events, which may contain duplicate deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.decoding.events import decode_full_events
from pagetide.functions.times import parse_time
from pagetide.schemas import MESSAGE_SCHEMA, PAGE_EVENT_SCHEMA
from pagetide.sources.data_folder import find_table, load_table
from pagetide.sources.parquet import create_empty_df, read_parquet

EVENT_ARCHIVE = "event_archive"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived events with all fields. ``event_date`` is null for events without a parseable timestamp."""
    return read_parquet(
        spark, path, decode_full_events(create_empty_df(spark, MESSAGE_SCHEMA)).schema
    )


def to_page_events(archive_df: DataFrame) -> DataFrame:
    """Convert archived events to ``PAGE_EVENT_SCHEMA``. Events without an ID cannot be deduplicated and are dropped."""
    registered_at = parse_time(F.col("performer.user_registration_dt"))
    derived_cols = {
        "event_id": F.col("meta.id"),
        "domain": F.col("meta.domain"),
        "created_at": parse_time(F.col("meta.dt")),
        "rev_comment": F.col("comment"),
        "performer": F.col("performer").withField(
            "user_registration_dt", registered_at
        ),
    }
    return (
        archive_df.withColumns(derived_cols)
        .dropna(subset="event_id")
        .select(PAGE_EVENT_SCHEMA.names)
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all events, including duplicates, with the ``performer`` struct flattened into top-level columns.

    Reads the archive job's output, ``page_events``, or both, depending on which exist in ``data_dir``.
    """
    archive_path = find_table(spark, data_dir, EVENT_ARCHIVE)
    df = (
        to_page_events(read_archive(spark, archive_path))
        if archive_path
        else load_table(spark, data_dir, "page_events")
    )
    if archive_path and find_table(spark, data_dir, "page_events"):
        df = df.unionByName(load_table(spark, data_dir, "page_events"))
    return df.select("*", "performer.*").drop("performer")


def deduplicate_events(events_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with ``event_id`` and the given columns.

    Duplicate deliveries are identical, so large text columns can be dropped before the shuffle.
    """
    return events_df.select("event_id", *columns).distinct()
