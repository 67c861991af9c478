"""Deduplicated views of the stream, for consumers that cannot upsert."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import DAY
from pagetide.operators.repeats import deduplicate_within_batches
from pagetide.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA
from pagetide.session import cached
from pagetide.sources.folders import make_folder
from pagetide.sources.parquet import append_idempotent, parquet_sink, read_parquet
from pagetide.sources.progress import BatchEnd
from pagetide.sources.serving import CREATED_PAGES
from pagetide.sources.topics import Topic
from pagetide.streaming.runner import StreamRunner, batch_idempotency_key
from pagetide.streaming.views.base import LiveView

DEDUP_RETENTION_DAYS = 3.0


class DistinctRecords(LiveView):
    """Deduplicated records, regardless of how far apart duplicates arrive or how they are serialized.

    A record that differs in any field is a correction and is also emitted. Since a duplicate may arrive
    at any time, the state is unbounded and retains every record seen.
    """

    name = "distinct_records"
    fields = RECORD_SCHEMA.names

    def follow(
        self, runner: StreamRunner, messages: DataFrame, source: Topic
    ) -> list[StreamingQuery]:
        deduplicated = deduplicate_within_batches(
            self.records(messages).select(self.fields)
        ).dropDuplicates()
        return [runner.start(self.name, parquet_sink(deduplicated, self.path))]

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, RECORD_SCHEMA)

    def records(self, messages: DataFrame) -> DataFrame:
        """Return the records with no nulls in the page creation key."""
        return super().records(messages).dropna(subset=CREATED_PAGES.key.names)


class RecentlyDistinctRecords(DistinctRecords):
    """Deduplicated records with bounded state: each record is retained for ``horizon`` after its arrival.

    State eviction can let a duplicate through, but never loses a record. A message published more than
    ``horizon`` before the latest one can no longer be checked against the state, so it is emitted.
    """

    name = "recently_distinct_records"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        horizon: timedelta = DEDUP_RETENTION_DAYS * DAY,
    ):
        super().__init__(spark, root)
        self.horizon = horizon

    def follow(
        self, runner: StreamRunner, messages: DataFrame, source: Topic
    ) -> list[StreamingQuery]:
        incoming = deduplicate_within_batches(
            self.records(messages).select(*self.fields, "msg_time"), time="msg_time"
        )
        watermarked = incoming.withWatermark(
            "msg_time", f"{self.horizon.total_seconds():.0f} seconds"
        )
        deduplicated = watermarked.dropDuplicatesWithinWatermark(self.fields).drop(
            "msg_time"
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            watermark = BatchEnd.of(
                self.spark, runner.progress_of(self.name), batch_id
            ).watermark_millis
            is_deduplicated = F.col("msg_time").isNull()
            is_late = F.unix_millis("msg_time") <= watermark
            with cached(batch.filter(is_deduplicated | is_late)) as new_or_late:
                late_records = self.records(
                    new_or_late.filter(is_late).select(MESSAGE_SCHEMA.names)
                ).select(self.fields)
                records = (
                    new_or_late.filter(is_deduplicated)
                    .select(self.fields)
                    .union(late_records)
                    .distinct()
                )
                append_idempotent(
                    records, self.path, batch_idempotency_key(batch, batch_id)
                )

        # Spark drops rows behind the watermark, so the raw messages are also sent directly to the sink.
        make_folder(self.spark, self.path)
        combined = deduplicated.unionByName(messages, allowMissingColumns=True)
        return [runner.start(self.name, combined.writeStream.foreachBatch(write_batch))]


def stream_drop_replays(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the processed topic's deduplicated records to a folder and return its rows."""
    return DistinctRecords.catch_up(spark, data_dir, target)


def stream_drop_recent_replays(
    spark: SparkSession,
    data_dir: str,
    horizon_days: float = DEDUP_RETENTION_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Drop duplicates that arrive within ``horizon_days``, keeping the state bounded."""
    return RecentlyDistinctRecords.catch_up(
        spark, data_dir, target, horizon=horizon_days * DAY
    )
