"""Batch and streaming I/O for plain Parquet files with an explicit schema."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from pagetide.session import get_shuffle_parallelism
from pagetide.sources import folders

BATCH_BYTES_PER_TASK = 2**30

_COMPLETE = "_COMPLETE"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .filter(F.lit(False))
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns from a file or directory. For streaming output, only committed batches are read."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def create_file_stream_reader(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches to 1 GiB per task, unless ``options`` sets a limit.

    This bounds both the data held on the executors and the work repeated after a failure.
    """
    options = options or {}
    has_limit = any(
        name.lower() in ("maxbytespertrigger", "maxfilespertrigger") for name in options
    )
    limit = (
        {}
        if has_limit
        else {
            "maxBytesPerTrigger": str(
                get_shuffle_parallelism(spark) * BATCH_BYTES_PER_TASK
            )
        }
    )
    return spark.readStream.options(**limit, **options)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream files as they arrive in a directory, or read a single file as a bounded stream."""
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap the file name in a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return (
        create_file_stream_reader(spark, options)
        .schema(schema)
        .parquet(path)
        .select(schema.names)
    )


def parquet_sink(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that appends a stream to a directory. Spark's file sink log ensures exactly-once output."""
    return stream.writeStream.format("parquet").option("path", folder)


def append_idempotent(
    rows: DataFrame, folder: str, batch_name: str, partition_by: str | None = None
) -> None:
    """Append rows to a plain Parquet directory, unless ``batch_name`` has already been appended.

    Files are staged and then moved into place. If the move is interrupted, the next call moves the remaining files.
    """
    spark = rows.sparkSession
    batch_dir = folders.join_path(folder, "_batches", batch_name)
    attempt_dirs = [
        folders.join_path(batch_dir, attempt)
        for attempt in sorted(folders.list_names(spark, batch_dir))
    ]
    staging_dir = next(
        (
            d
            for d in attempt_dirs
            if folders.exists(spark, folders.join_path(d, _COMPLETE))
        ),
        None,
    )
    if staging_dir is None:
        staging_dir = folders.join_path(batch_dir, uuid.uuid4().hex)
        rows.write.parquet(staging_dir, partitionBy=partition_by)
        folders.make_empty_file(spark, folders.join_path(staging_dir, _COMPLETE))
    for partition in [
        entry for entry in folders.list_names(spark, staging_dir) if "=" in entry
    ] or [""]:
        source = folders.join_path(staging_dir, partition)
        destination = folders.join_path(folder, partition)
        folders.make_folder(spark, destination)
        for file_name in folders.list_names(spark, source):
            if file_name.endswith(".parquet"):
                folders.move(
                    spark,
                    folders.join_path(source, file_name),
                    folders.join_path(destination, file_name),
                )
