"""Base classes and shared helpers for live views."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pagetide.decoding.records import decode_records
from pagetide.schemas import LONG, struct_of
from pagetide.sources.data_folder import load_table, processed_topic
from pagetide.sources.folders import join_path
from pagetide.sources.keyed import KeyedTable, TableLayout
from pagetide.sources.topics import Topic
from pagetide.sources.versioned import VersionedTable
from pagetide.streaming.runner import StreamRunner, prepare_backlog_run, await_streams

# A view's keyed table keeps the row with the highest batch ID for each key.
UPDATE_ORDER = struct_of(batch_id=LONG)


class LiveView(ABC):
    """A materialized view stored in the folder ``name`` under ``root``.

    Its table is coupled to its checkpoint, which holds the streaming state: to rebuild a view,
    use a new folder for both.
    """

    name: str
    # Record fields required by the view.
    fields: Sequence[str]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.path = join_path(root, self.name)

    @abstractmethod
    def follow(
        self, runner: StreamRunner, messages: DataFrame, source: Topic
    ) -> list[StreamingQuery]:
        """Start updating the view from ``messages``, a stream of the processed topic ``source``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""

    @classmethod
    def catch_up(
        cls, spark: SparkSession, data_dir: str, target: str | None, **settings: object
    ) -> DataFrame:
        """Consume the backlog of the processed topic in ``data_dir``, and return the view."""
        runner, target = prepare_backlog_run(spark, cls.name, target)
        view = cls(spark, target, **settings)
        topic = processed_topic(spark, data_dir)
        view.take_baseline(data_dir)
        await_streams(view.follow(runner, topic.stream(spark), topic))
        return view.read()

    def take_baseline(self, data_dir: str) -> None:
        """Snapshot any baseline data the view needs from the tables in ``data_dir``. No-op by default."""

    def records(self, messages: DataFrame) -> DataFrame:
        """Decode the fields required by the view from ``messages``."""
        return decode_records(messages, self.fields)


class SeededView(LiveView):
    """A view seeded with the distinct ``baseline_key`` values of a stored table.

    The keys are copied once and loaded into state during the first batches. A stream-static join
    would instead rescan the table for every batch and expose the view to concurrent changes.
    """

    baseline_table: TableLayout
    baseline_key: StructType

    def take_baseline(self, data_dir: str) -> None:
        """Snapshot the baseline keys, unless a previous run has already done so."""
        if not self._baseline.exists():
            keys = load_table(self.spark, data_dir, self.baseline_table.name).select(
                self.baseline_key.names
            )
            self._baseline.replace(
                keys
                if self.baseline_key == self.baseline_table.key
                else keys.distinct()
            )

    def baseline_stream(self) -> DataFrame:
        """Return the baseline keys as a stream. They may arrive before or after records with the same key."""
        if not self._baseline.exists():
            raise ValueError(
                f"The view {self.name} needs {self.baseline_table.name} as a baseline on its first start."
            )
        return self._baseline.stream_snapshot()

    @property
    def _baseline(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}_baseline", self.baseline_key)


def upsert_batch(table: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    """Upsert a batch's changed rows into a view's table, compacting it if needed."""
    table.upsert(rows.withColumn("batch_id", F.lit(batch_id).cast(LONG)))
    table.compact_if_fragmented()


def upsert_sink(updates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return an update-mode writer that upserts only the aggregate groups changed by each batch."""
    return updates.writeStream.outputMode("update").foreachBatch(
        partial(upsert_batch, table)
    )
