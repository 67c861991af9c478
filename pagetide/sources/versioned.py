"""Versioned Parquet tables backed by immutable folders.

Each write is one Spark job into a new ``version=...`` folder, committed by a journal entry that references it.
Writes are therefore atomic, a failed job leaves the table unchanged, and a job can read the table that it
replaces. A rewrite's entry lists all active folders, so loading a table only requires that entry and those
of subsequent appends, regardless of the length of its history.
"""

import copy
import dataclasses
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.sources import folders
from pagetide.sources.journal import Journal, unique_folder_name
from pagetide.sources.parquet import create_empty_df, stream_parquet

# Number of appended batches after which a stream compacts the log.
MANY_VERSIONS = 50

_PREFIX = "version="

# Maps each version folder to its active partition folders, or to None if the whole version is active.
_Folders = dict[str, list[str] | None]


@dataclass(frozen=True)
class _TableState:
    """Table state after a number of ``rewrites`` and ``appends``. ``revision`` counts rewrites that changed data."""

    rewrites: int = 0
    appends: int = 0
    revision: int = 0
    snapshot: _Folders = field(default_factory=dict)
    log: _Folders = field(default_factory=dict)
    tag: str | None = None


class VersionedTable:
    """A table stored as a snapshot plus an append log, optionally partitioned by one column.

    Supports one append job and one rewrite job at a time. They can run concurrently if the rewrite uses
    :meth:`pinned`; if two pinned rewrites conflict, the second to commit raises ``FileExistsError``.
    Partitions are identified by their value cast to a string.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        snapshot_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = [partition_by] if partition_by else []
        self._sort_by = [*self._partition_by, *sort_by]
        self._snapshot_options = snapshot_options or {}
        self._rewrites = Journal(spark, folders.join_path(path, "_rewrites"))
        self._appends = Journal(spark, folders.join_path(path, "_appends"))
        self._pinned_state: _TableState | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        state = self._state()
        return bool(state.rewrites or state.appends)

    def has_log(self) -> bool:
        """Return whether the append log is non-empty."""
        return bool(self._state().log)

    def is_fragmented(self, appends: int | None = None) -> bool:
        """Return whether the log has reached the compaction threshold ``appends`` (default ``MANY_VERSIONS``)."""
        return len(self._state().log) >= (appends or MANY_VERSIONS)

    def last_tag(self) -> str | None:
        """Return the tag of the latest tagged write, which lets a job detect work it has already committed."""
        return self._state().tag

    def position(self) -> str:
        """Return an identifier for the table's current contents that is stable across compaction."""
        state = self._state()
        return f"{state.revision}:{state.appends}"

    def pinned(self) -> "VersionedTable":
        """Return the table pinned to its current state. Rewriting it preserves concurrent appends."""
        return self._at(self._state())

    def split_at(self, position: str) -> tuple["VersionedTable", DataFrame] | None:
        """Return the table as of ``position`` and the rows appended since, or None if a rewrite has merged them."""
        revision, appends = map(int, position.split(":"))
        current = self._state()
        previous = self._replay(current.rewrites, appends)
        if (previous.revision, previous.appends) != (revision, appends):
            return None
        return self._at(previous), self._scan(
            {name: None for name in current.log if name not in previous.log}
        )

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table has never been written."""
        state = self._state()
        return self._scan(state.snapshot | state.log)

    def snapshot_and_log(self) -> tuple[DataFrame, DataFrame]:
        """Return the snapshot and the append log as separate DataFrames."""
        state = self._state()
        return self._scan(state.snapshot), self._scan(state.log)

    def stream_snapshot(self) -> DataFrame:
        """Read the snapshot as a stream. The table must have been written once, in full."""
        (name,) = self._state().snapshot
        return stream_parquet(
            self.spark, folders.join_path(self.path, name), self.schema
        )

    def partitions_of(self, rows: DataFrame, whole_files: bool = False) -> list[str]:
        """Return the distinct partition values in ``rows``. Only these values are collected to the driver.

        Set ``whole_files`` if ``rows`` are unfiltered files of this table, to use their paths and avoid a scan.
        """
        # Spark reports no input files for a cached DataFrame.
        if whole_files and (paths := rows.inputFiles()):
            return sorted({path.split("/")[-2].partition("=")[2] for path in paths})
        return [
            name
            for (name,) in rows.select(self._partition_by)
            .distinct()
            .select(self._partition_name)
            .collect()
        ]

    def in_partitions(self, partitions: Sequence[str]) -> Column:
        """Return a predicate that matches the given partitions and prunes all others."""
        return self._partition_name.isin(list(partitions))

    def superseded_folders(self) -> list[str]:
        """List versions for retention cleanup: those that no new reader uses and no in-flight write will commit."""
        state = self._state()
        last_committed = {
            "snapshot": state.rewrites,
            "kept": state.rewrites,
            "log": state.appends,
        }

        def is_superseded(name: str) -> bool:
            kind, commit_number, _ = name.removeprefix(_PREFIX).split("-")
            return (
                int(commit_number) <= last_committed[kind]
                and name not in state.snapshot | state.log
            )

        names = [
            name
            for name in folders.list_names(self.spark, self.path)
            if name.startswith(_PREFIX)
        ]
        return [
            folders.join_path(self.path, name)
            for name in sorted(filter(is_superseded, names))
        ]

    def clustered(
        self, rows: DataFrame, preclustered_rows: DataFrame | None = None
    ) -> DataFrame:
        """Cluster rows into the snapshot layout: few files per partition, sorted within each file.

        ``preclustered_rows`` are additional rows read directly from snapshot files, so they need no shuffle.
        """
        # Adaptive query execution splits large partitions across tasks and coalesces small ones.
        if (
            self._partition_by
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            rows = rows.hint("rebalance", *self._partition_by)
        if preclustered_rows is not None:
            rows = rows.unionByName(preclustered_rows)
        return rows.sortWithinPartitions(*self._sort_by) if self._sort_by else rows

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows to the log without a shuffle."""
        commit_number = self._appends.last_number() + 1
        self._appends.write(
            commit_number,
            {"folder": self._write(rows, "log", commit_number), "tag": tag},
        )

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        commit = self.prepare_replacement(rows, tag)
        commit()

    def prepare_replacement(
        self, rows: DataFrame, tag: str | None = None
    ) -> Callable[[], None]:
        """Stage ``rows`` and return a callback that commits them as the table's full contents."""
        state = self._state()
        return partial(
            self._publish, state, {self._write_snapshot(rows, state): None}, {}, tag
        )

    def replace_partitions(
        self, rows: DataFrame, partitions: Sequence[str], tag: str | None = None
    ) -> None:
        """Replace the given partitions with the matching ``rows``, leaving other partitions' files untouched."""
        state = self._state()
        staged = (
            {
                self._write_snapshot(
                    rows.filter(self.in_partitions(partitions)), state
                ): None
            }
            if partitions
            else {}
        )
        replaced = {f"{self._partition_by[0]}={name}" for name in partitions}
        self._publish(
            state,
            self._without(state.snapshot, replaced) | staged,
            self._without(state.log, replaced),
            tag,
        )

    def replace_log(
        self,
        snapshot: DataFrame,
        fresh_log: DataFrame | None = None,
        preclustered_rows: DataFrame | None = None,
    ) -> None:
        """Replace the partitions present in ``snapshot``, and reset the log to ``fresh_log`` (empty by default).

        ``preclustered_rows`` from the old snapshot are included in the new one without a shuffle.
        """
        state = self._state()
        log = (
            {}
            if fresh_log is None
            else {self._write(fresh_log, "kept", state.rewrites + 1): None}
        )
        name = self._write_snapshot(snapshot, state, preclustered_rows)
        unchanged = (
            self._without(state.snapshot, set(self._partitions_in(name)))
            if self._partition_by
            else {}
        )
        self._publish(state, unchanged | {name: None}, log, same_rows=True)

    def compact(self) -> None:
        """Move the log's rows into the snapshot unchanged, rewriting only the affected partitions."""
        table = self.pinned()
        snapshot, log = table.snapshot_and_log()
        if table.has_log():
            if self._partition_by:
                snapshot = snapshot.filter(self.in_partitions(self.partitions_of(log)))
            table.replace_log(snapshot.union(log))

    def retag(self, tag: str) -> None:
        """Update the tag without changing any data."""
        state = self._state()
        self._publish(state, state.snapshot, state.log, tag, same_rows=True)

    @property
    def _partition_name(self) -> Column:
        return F.col(self._partition_by[0]).cast("string")

    def _at(self, state: _TableState) -> "VersionedTable":
        table = copy.copy(self)
        table._pinned_state = state
        return table

    def _state(self) -> _TableState:
        return self._pinned_state or self._replay(self._rewrites.last_number())

    def _replay(
        self, rewrite_number: int, last_append: float = math.inf
    ) -> _TableState:
        state = _TableState(**self._rewrites.read(rewrite_number) or {})
        while state.appends < last_append and (
            entry := self._appends.read(state.appends + 1)
        ):
            log = state.log | {entry["folder"]: None}
            tag = state.tag if entry["tag"] is None else entry["tag"]
            state = dataclasses.replace(
                state, appends=state.appends + 1, log=log, tag=tag
            )
        return state

    def _publish(
        self,
        before: _TableState,
        snapshot: _Folders,
        log: _Folders,
        tag: str | None = None,
        same_rows: bool = False,
    ) -> None:
        revision = before.revision + (not same_rows)
        tag = before.tag if tag is None else tag
        state = _TableState(
            before.rewrites + 1, before.appends, revision, snapshot, log, tag
        )
        self._rewrites.write(state.rewrites, dataclasses.asdict(state))

    def _without(self, versions: _Folders, replaced: set[str]) -> _Folders:
        remaining = {}
        for name, active in versions.items():
            partitions = set(active or self._partitions_in(name))
            if partitions - replaced:
                remaining[name] = (
                    sorted(partitions - replaced) if partitions & replaced else active
                )
        return remaining

    def _partitions_in(self, name: str) -> list[str]:
        return [
            entry
            for entry in folders.list_names(
                self.spark, folders.join_path(self.path, name)
            )
            if "=" in entry
        ]

    def _scan(self, versions: _Folders) -> DataFrame:
        paths = [
            folders.join_path(self.path, name, part)
            for name, active in versions.items()
            for part in active or [""]
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def _write_snapshot(
        self,
        rows: DataFrame,
        before: _TableState,
        preclustered_rows: DataFrame | None = None,
    ) -> str:
        rows = self.clustered(rows.select(self.schema.names), preclustered_rows)
        return self._write(
            rows, "snapshot", before.rewrites + 1, self._snapshot_options
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        commit_number: int,
        options: Mapping[str, str] | None = None,
    ) -> str:
        name = unique_folder_name(_PREFIX + kind, commit_number)
        writer = rows.select(self.schema.names).write.options(**options or {})
        writer.partitionBy(*self._partition_by).parquet(
            folders.join_path(self.path, name)
        )
        return name
