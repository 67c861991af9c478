"""Resolve and load tables by name from a data folder.

A table is either an export, ``<name>.parquet``, or a live table in the folder ``<name>`` that the
ingest jobs maintain. Every query supports both formats.
"""

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.periods import DAY_COLUMN
from pagetide.schemas import (
    FEED_LINE_SCHEMA,
    LOOKUP_REQUEST_SCHEMA,
    PAGE_EVENT_SCHEMA,
    RANGE_REQUEST_SCHEMA,
    struct_of,
)
from pagetide.sources import folders
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.parquet import read_parquet
from pagetide.sources.serving import SERVING_LAYOUTS
from pagetide.sources.topics import FolderTopic

INPUT_TOPIC = "input_topic"
PROCESSED_TOPIC = "processed_topic"

TABLE_SCHEMAS = {
    **{
        name: struct_of(layout.key, layout.values)
        for name, layout in SERVING_LAYOUTS.items()
    },
    "feed_lines": FEED_LINE_SCHEMA,
    "page_events": PAGE_EVENT_SCHEMA,
    "lookup_requests": LOOKUP_REQUEST_SCHEMA,
    "range_requests": RANGE_REQUEST_SCHEMA,
}

_EXPORT_SUFFIX = ".parquet"


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the table's path, or None if it is missing. Raise if both formats exist, since one would be ignored."""
    candidate_paths = [
        folders.join_path(data_dir, name + _EXPORT_SUFFIX),
        folders.join_path(data_dir, name),
    ]
    existing_paths = [path for path in candidate_paths if folders.exists(spark, path)]
    if len(existing_paths) > 1:
        raise ValueError(
            f"{data_dir} holds {name} both as an export and as a live table. Keep the export in another folder."
        )
    return existing_paths[0] if existing_paths else None


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a required table, raising ``FileNotFoundError`` if it is missing."""
    path = find_table(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}.")
    return path


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table's current rows, including the partition column if the table is partitioned by day."""
    path = table_path(spark, data_dir, name)
    layout = SERVING_LAYOUTS.get(name)
    if layout is None or path.endswith(_EXPORT_SUFFIX):
        return read_parquet(spark, path, TABLE_SCHEMAS[name])
    columns = [*layout.columns, DAY_COLUMN] if layout.by_day else layout.columns
    return KeyedTable(spark, data_dir, layout).read_detailed().select(columns)


def input_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the topic that contains raw events."""
    return FolderTopic(table_path(spark, data_dir, INPUT_TOPIC))


def processed_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the topic that contains flattened records."""
    return FolderTopic(table_path(spark, data_dir, PROCESSED_TOPIC))
