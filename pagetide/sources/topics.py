"""Topics of keyless messages, backed by Kafka or by a directory of Parquet files.

Both backends expose the columns of ``schemas.MESSAGE_SCHEMA``, so every job can run on either.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagetide.functions.times import as_utc
from pagetide.schemas import MESSAGE_SCHEMA
from pagetide.session import get_shuffle_parallelism
from pagetide.sources.folders import make_folder
from pagetide.sources.parquet import (
    append_idempotent,
    create_empty_df,
    parquet_sink,
    read_parquet,
    stream_parquet,
)
from pagetide.sources.progress import BatchEnd

_KAFKA_SCHEME = "kafka://"
# Limit micro-batches to this many messages per task when catching up on a Kafka backlog.
_BATCH_OFFSETS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. ``options``, such as maxBytesPerTrigger, are passed to the file source.

    A published message retains the timestamp, partition and offset of its source row, so arrival
    order is preserved across downstream jobs and retries.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, after: datetime | None = None) -> DataFrame:
        """Read all retained messages, or only those published after the given time."""
        return _filter_published_after(
            read_parquet(spark, self.path, MESSAGE_SCHEMA), after
        )

    def unread(self, batch_end: BatchEnd) -> DataFrame:
        """Read the messages not yet consumed as of ``batch_end``, regardless of age. Only unread files are opened."""
        spark = batch_end.spark
        files_df = (
            spark.read.format("binaryFile")
            .load(self.path)
            .select("_metadata.file_path")
        )
        for consumed_df in batch_end.files_read():
            files_df = files_df.join(
                consumed_df,
                _strip_scheme("file_path") == _strip_scheme("path"),
                "left_anti",
            )
        paths = [unquote(path) for (path,) in files_df.collect()]
        return (
            spark.read.schema(MESSAGE_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(spark, MESSAGE_SCHEMA)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all retained messages, and new ones as they arrive."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.options)

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create the topic directory so that consumers can start before the first message is published."""
        make_folder(spark, self.path)

    def publish(self, df: DataFrame, batch_name: str) -> None:
        """Publish a batch exactly once, using ``batch_name`` as the idempotency key."""
        append_idempotent(df.select(MESSAGE_SCHEMA.names), self.path, batch_name)

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each message exactly once."""
        return parquet_sink(df.select(MESSAGE_SCHEMA.names), self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector, which must be on the classpath.

    Partitions are split into offset ranges across all cores, so neither partition count nor skew limits parallelism.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, after: datetime | None = None) -> DataFrame:
        """Read all retained messages, or only those published after the given time."""
        reader = spark.read.format("kafka").options(**self.source_options(spark, after))
        return _filter_published_after(from_kafka(reader.load()), after)

    def unread(self, batch_end: BatchEnd) -> DataFrame:
        """Read the messages not yet consumed as of ``batch_end``."""
        return from_kafka(
            batch_end.spark.read.format("kafka")
            .options(**self.options_after(batch_end))
            .load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all retained messages, and new ones as they arrive."""
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger",
            get_shuffle_parallelism(spark) * _BATCH_OFFSETS_PER_TASK,
        )
        return from_kafka(reader.options(**self.source_options(spark)).load())

    def create_if_absent(self, spark: SparkSession) -> None:
        """Do nothing: Kafka topics are created by the brokers."""

    def publish(self, df: DataFrame, batch_name: str) -> None:
        """Publish a batch. This is not idempotent: retrying a batch produces duplicates."""
        df.select(F.col("msg_value").alias("value")).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each message at least once. The broker assigns the offsets."""
        values_df = df.select(F.col("msg_value").alias("value"))
        return values_df.writeStream.format("kafka").options(**self.sink_options())

    def source_options(
        self, spark: SparkSession, after: datetime | None = None
    ) -> dict[str, str]:
        """Return connector options for reading from the earliest offsets, or from the given timestamp."""
        start_options = {"startingOffsets": "earliest"}
        if after is not None:
            start_options = {
                "startingTimestamp": str(int(as_utc(after).timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        subscription = {
            "subscribe": self.name,
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **start_options,
            **self.options,
        }

    def options_after(self, batch_end: BatchEnd) -> dict[str, str]:
        """Return connector options for resuming from a micro-batch's end offsets."""
        overrides = {
            "startingOffsets": json.dumps(offsets)
            for offsets in batch_end.positions
            if self.name in offsets
        }
        return self.source_options(batch_end.spark) | overrides

    def sink_options(self) -> dict[str, str]:
        """Return connector options for writing to the topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def open_topic(address: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open the Kafka topic at ``kafka://host:port[,host:port...]/name``. Any other address is a directory path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, options or {})
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, got {address!r}.")
    return KafkaTopic(servers, name, options or {})


def from_kafka(df: DataFrame) -> DataFrame:
    """Select and rename the Kafka source columns to match ``MESSAGE_SCHEMA``."""
    return df.select("timestamp", "partition", "offset", "value").toDF(
        *MESSAGE_SCHEMA.names
    )


def _strip_scheme(uri_col: str) -> Column:
    return F.regexp_replace(uri_col, "^[^:/]+:/+", "")


def _filter_published_after(df: DataFrame, after: datetime | None) -> DataFrame:
    return df if after is None else df.filter(F.col("msg_time") > as_utc(after))
