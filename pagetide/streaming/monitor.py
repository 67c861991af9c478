"""A record of how the ingest streams are doing, so that a stalled one is noticed."""

import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from pagetide.functions.times import MINUTE, to_utc_date
from pagetide.schemas import DATE, LONG, STRING, TIMESTAMP, struct_of
from pagetide.sources.data_folder import PROCESSED_TOPIC, input_topic, processed_topic
from pagetide.sources.folders import join_path
from pagetide.sources.progress import BatchEnd
from pagetide.sources.serving import ServingTables
from pagetide.sources.topics import FolderTopic, Topic
from pagetide.sources.versioned import VersionedTable
from pagetide.streaming.ingest import start_flattening, start_serving
from pagetide.streaming.runner import (
    StreamRunner,
    prepare_backlog_run,
    stream_name,
    await_streams,
)

# One check on one stream. Batches, messages and busy time are those since the check before.
HEALTH_CHECK_SCHEMA = struct_of(
    stream_name=STRING,
    run_id=STRING,
    checked_at=TIMESTAMP,
    state=STRING,
    error=STRING,
    batches=LONG,
    messages_read=LONG,
    busy_ms=LONG,
    read_up_to=TIMESTAMP,
    backlog_messages=LONG,
)

_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass
class _MonitoredStream:
    stream: StreamingQuery
    source: Topic
    progress: str
    last_batch_id: int = -1
    # The batches that have ended since the last check.
    batches: list[StreamingQueryProgress] = field(default_factory=list)

    def note_batches(self) -> None:
        """Spark remembers only the latest hundred batches, so they are noted as they pass."""
        for batch in self.stream.recentProgress:
            if batch.numInputRows and batch.batchId > self.last_batch_id:
                self.batches.append(batch)
                self.last_batch_id = batch.batchId


class ProgressMonitor:
    """Checks on streams at intervals and appends what it finds to a table.

    A stream's backlog is the number of messages in the files, or at the offsets, that its saved progress
    does not cover. That holds across restarts, and whatever the messages' times.
    """

    def __init__(self, spark: SparkSession, path: str, interval: timedelta = MINUTE):
        self.spark = spark
        self.checks = VersionedTable(
            spark,
            path,
            struct_of(HEALTH_CHECK_SCHEMA, checked_on=DATE),
            partition_by="checked_on",
        )
        self._interval = interval
        self._watched: list[_MonitoredStream] = []
        self._next_check = 0.0

    def watch(
        self,
        runner: StreamRunner,
        source: Topic,
        start: Callable[[DataFrame], list[StreamingQuery]],
    ) -> None:
        """Start a job of ``runner`` on the messages of ``source``, and check on its streams from now on."""
        read = F.count("*").alias("messages"), F.unix_micros(F.max("msg_time")).alias(
            "newest"
        )
        for stream in start(source.stream(self.spark).observe("source", *read)):
            self._watched.append(
                _MonitoredStream(
                    stream, source, runner.progress_of(stream_name(stream))
                )
            )

    def wait(self) -> None:
        """Wait for the streams like ``wait_for``. How they ended is recorded, failure included."""
        try:
            await_streams([watched.stream for watched in self._watched], self._poll)
        finally:
            self.check()

    def check(self) -> None:
        """Record the state of every stream now."""
        rows = pa.Table.from_pylist(
            [self._check(watched) for watched in self._watched],
            to_arrow_schema(HEALTH_CHECK_SCHEMA),
        )
        self.checks.append(
            self.spark.createDataFrame(rows)
            .withColumn("checked_on", to_utc_date("checked_at"))
            .coalesce(1)
        )
        if self.checks.is_fragmented():
            self.checks.compact()
        self._next_check = time.monotonic() + self._interval.total_seconds()

    def report(self, patience: timedelta = 10 * MINUTE) -> DataFrame:
        """Throughput, backlog and failures per stream.

        A stream is stalled if it has failed, if it has had a backlog for longer than ``patience``
        without reading anything, or if it was last seen running that long ago.
        """
        did_read = F.col("messages_read") > 0
        backlog = F.col("backlog_messages")
        streams = self.checks.read().groupBy("stream_name")
        totals = streams.agg(
            F.max_by("state", "checked_at").alias("state"),
            F.sum("batches").alias("batches"),
            F.sum("messages_read").alias("messages_read"),
            F.try_divide(1000 * F.sum("messages_read"), F.sum("busy_ms")).alias(
                "messages_per_second"
            ),
            F.max("read_up_to").alias("read_up_to"),
            F.max_by(backlog, "checked_at").alias("backlog_messages"),
            F.max(backlog).alias("peak_backlog_messages"),
            F.count_distinct(F.when(F.col("state") == "failed", F.col("run_id"))).alias(
                "failures"
            ),
            F.max_by(
                "error", F.when(F.col("error").isNotNull(), F.col("checked_at"))
            ).alias("last_error"),
            F.coalesce(
                F.max(F.when(did_read | (backlog == 0), F.col("checked_at"))),
                F.min("checked_at"),
            ).alias("last_healthy_at"),
        )
        is_overdue = F.col("last_healthy_at") < F.current_timestamp() - patience
        should_be_working = (F.col("state") == "running") | (backlog > 0)
        is_stalled = (F.col("state") == "failed") | (should_be_working & is_overdue)
        return totals.withColumn("is_stalled", is_stalled).drop("last_healthy_at")

    def _poll(self) -> None:
        for watched in self._watched:
            watched.note_batches()
        if time.monotonic() >= self._next_check:
            self.check()

    def _check(self, watched: _MonitoredStream) -> dict:
        stream = watched.stream
        is_active = stream.isActive
        failure = stream.exception()
        watched.note_batches()
        batches, watched.batches = watched.batches, []
        read = [
            batch.observedMetrics["source"]
            for batch in batches
            if "source" in batch.observedMetrics
        ]
        return {
            "stream_name": stream_name(stream),
            "run_id": stream.runId,
            "checked_at": datetime.now(UTC),
            "state": "failed" if failure else "running" if is_active else "stopped",
            "error": str(failure) if failure else None,
            "batches": len(batches),
            "messages_read": sum(batch["messages"] for batch in read),
            "busy_ms": sum(batch.batchDuration for batch in batches),
            "read_up_to": max(
                filter(None, [_micros_to_datetime(batch["newest"]) for batch in read]),
                default=None,
            ),
            "backlog_messages": watched.source.unread(
                BatchEnd.last_finished(self.spark, watched.progress)
            ).count(),
        }


def ingest_progress_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run both topic jobs under a monitor, and report their throughput, backlog and failures."""
    runner, target = prepare_backlog_run(spark, "monitored-ingest", target)
    flat = FolderTopic(join_path(target, PROCESSED_TOPIC))
    tables = ServingTables(spark, target)
    monitor = ProgressMonitor(spark, join_path(target, "progress_checks"))
    monitor.watch(
        runner,
        input_topic(spark, data_dir),
        lambda messages: start_flattening(runner, messages, flat),
    )
    monitor.watch(
        runner,
        processed_topic(spark, data_dir),
        lambda messages: start_serving(runner, messages, tables),
    )
    monitor.wait()
    return monitor.report()


def _micros_to_datetime(micros: int | None) -> datetime | None:
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)
