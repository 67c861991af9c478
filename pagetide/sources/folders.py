"""File system utilities for any storage Spark can access, and scratch directories on shared storage."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from pagetide.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves to the same location on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _locate(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file to a path in an existing directory. Raises ``FileExistsError`` instead of overwriting."""
    (fs, source_path), (_, destination_path) = _locate(spark, path), _locate(
        spark, destination
    )
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(source_path, destination_path):
        raise OSError(f"Could not move {path} to {destination}.")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory accessible to all executors. It is deleted when the application exits."""
    folder = join_path(_get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and allows column pruning
    in downstream reads.
    """
    spark = rows.sparkSession
    path = join_path(create_scratch_folder(spark, label), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagetide-"))
    return sc.getCheckpointDir()


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
