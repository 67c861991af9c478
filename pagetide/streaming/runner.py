"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

import hashlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.session import cached, default_settings, is_local, run_concurrently
from pagetide.sources.folders import join_path, create_scratch_folder

# State is retained for arbitrarily late data, so store it on disk instead of on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamRunner:
    """Runs streams with a shared checkpoint root (``progress``) and trigger interval (``every``).

    If ``every`` is set, e.g. to ``"30 seconds"``, a stream runs until it is stopped. Otherwise it processes
    the available backlog and terminates. In both modes it resumes from its checkpoint.
    """

    spark: SparkSession
    progress: str
    every: str | None = None

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a stream with its own checkpoint under ``name``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # Spark requires unique names for active queries, even if they use different folders.
        suffix = hashlib.sha256(self.progress.encode()).hexdigest()[:8]
        writer = writer.queryName(f"{name}@{suffix}").option(
            "checkpointLocation", self.progress_of(name)
        )
        with default_settings(self.spark, _state_store_settings(self.spark)):
            return writer.trigger(**trigger).start()

    def progress_of(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return join_path(self.progress, name)

    def run_chain(self, stages: Iterable[Callable[[], list[StreamingQuery]]]) -> None:
        """Run stages that each consume the previous one's output: sequentially for a backlog, else concurrently."""
        streams: list[StreamingQuery] = []
        try:
            for start_stage in stages:
                streams += start_stage()
                if not self.every:
                    await_streams(streams)
            await_streams(streams)
        finally:
            _stop_streams(streams)


def prepare_backlog_run(
    spark: SparkSession, label: str, target: str | None
) -> tuple[StreamRunner, str]:
    """Return an ``availableNow`` runner and its output folder, which also holds the checkpoints."""
    target = target or create_scratch_folder(spark, label)
    return StreamRunner(spark, join_path(target, "progress")), target


def await_streams(
    streams: Sequence[StreamingQuery], on_poll: Callable[[], None] = lambda: None
) -> None:
    """Wait for all streams to terminate. As soon as any fails, stop the rest and raise its error."""
    try:
        while True:
            active = [stream for stream in streams if stream.isActive]
            for stream in streams:
                if error := stream.exception():
                    raise error
            if not active:
                return
            on_poll()
            active[0].awaitTermination(_POLL_SECONDS)
    finally:
        _stop_streams(streams)


def count_input_rows(stream: StreamingQuery) -> int:
    """Wait for a stream to terminate, and return its input row count for this run."""
    rows_per_batch: dict[int, int] = {}

    def record_progress() -> None:
        # Spark retains only recent progress updates, so record them on every poll.
        batches = stream.recentProgress
        rows_per_batch.update(
            {
                batch.batchId: batch.numInputRows
                for batch in batches
                if batch.numInputRows
            }
        )

    await_streams([stream], record_progress)
    record_progress()
    return sum(rows_per_batch.values())


def stream_name(stream: StreamingQuery) -> str:
    """Return the stream's name without the suffix added by the runner."""
    return stream.name.partition("@")[0]


def batch_idempotency_key(batch: DataFrame, batch_id: int) -> str:
    """Return a key that is unique to a micro-batch and stable across retries."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def fan_out_sink(
    stream: DataFrame, *sinks: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Compute each batch once and pass it to every sink with its idempotency key. Sinks must be idempotent."""

    def write_all(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            run_concurrently(
                batch.sparkSession,
                *[
                    partial(sink, batch, batch_idempotency_key(batch, batch_id))
                    for sink in sinks
                ],
            )

    return stream.writeStream.foreachBatch(write_all)


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. Each partition has its own store, so local mode uses one partition per core."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return (
        _ROCKSDB_STATE_SETTINGS | shuffle_settings
        if is_local(spark)
        else _ROCKSDB_STATE_SETTINGS
    )


def _stop_streams(streams: Sequence[StreamingQuery]) -> None:
    for stream in streams:
        stream.stop()
