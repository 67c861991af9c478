"""Read captures of the server-sent events (SSE) feed as ``schemas.FEED_LINE_SCHEMA`` rows."""

from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.schemas import FEED_LINE_SCHEMA, LONG
from pagetide.sources.parquet import (
    create_file_stream_reader,
    read_parquet,
    stream_parquet,
)

# A line id encodes the file number and an offset within the file, supporting files of up to 1 TB.
_IDS_PER_FILE = 10**12


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed capture stored as Parquet, with one row per line."""
    return read_parquet(spark, path, FEED_LINE_SCHEMA)


def stream_feed_table(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream a feed capture stored as Parquet, with one row per line."""
    return stream_parquet(spark, path, FEED_LINE_SCHEMA, options)


def stream_feed_text(
    spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream a feed capture stored as numbered text files, such as ``feed-000017.txt``.

    Each file is treated as one connection, with its modification time as ``received_at``. Line ids are ordered
    by the first number in the file name, then by line position. A large file is read by multiple tasks, so
    its ids have gaps at split boundaries.
    """
    file_name = F.col("_metadata.file_name")
    file_number = F.regexp_substr(file_name, F.lit(r"\d+")).try_cast(LONG)
    file_start_id = F.coalesce(
        F.try_multiply(file_number, F.lit(_IDS_PER_FILE)),
        F.raise_error(
            F.concat(
                F.lit("A capture file needs a number below 9 million in its name: "),
                file_name,
            )
        ),
    )
    text_stream = create_file_stream_reader(spark, options).text(folder)
    lines = text_stream.select(
        (file_start_id + F.col("_metadata.file_block_start")).alias("split_start"),
        file_number.alias("connection_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line_text"),
    )
    return lines.withColumn(
        "line_id", _generate_line_numbers(F.col("split_start"))
    ).select(FEED_LINE_SCHEMA.names)


def _generate_line_numbers(split_start: Column) -> Column:
    """Assign sequential line ids within each file split. Splits have fewer lines than bytes, so ids cannot collide."""

    @F.pandas_udf(LONG)
    def assign_line_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lines_per_split = Counter()
        for split_starts in batches:
            yield split_starts + split_starts.map(
                lines_per_split
            ) + split_starts.groupby(split_starts).cumcount()
            lines_per_split.update(split_starts.value_counts().to_dict())

    # Mark the UDF as nondeterministic so that filters are not pushed down below the line numbering.
    return assign_line_ids.asNondeterministic()(split_start)
