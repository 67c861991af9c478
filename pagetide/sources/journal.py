"""A numbered commit log for publishing output directories without overwriting data or listing past commits."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pagetide.sources import folders


class Journal:
    """A directory of small, immutable JSON entries, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known = 0

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses exponential search from the last known entry."""
        low, step = self._known, 1
        while self._has(low + step):
            low, step = low + step, 2 * step
        while step > 1:
            step //= 2
            low += step * self._has(low + step)
        self._known = low
        return low

    def read(self, number: int) -> dict | None:
        """Return the entry with the given number, or None if it does not exist."""
        return (
            json.loads(folders.read_text(self.spark, self._path(number)))
            if number and self._has(number)
            else None
        )

    def write(self, number: int, entry: dict) -> None:
        """Write an entry atomically. Raises ``FileExistsError`` if another job has already used the number."""
        folders.create_text_file_atomically(
            self.spark, self._path(number), json.dumps(entry)
        )

    def _has(self, number: int) -> bool:
        return folders.exists(self.spark, self._path(number))

    def _path(self, number: int) -> str:
        return folders.join_path(self.folder, f"{number:09d}.json")


def unique_folder_name(prefix: str, number: int) -> str:
    """Return a directory name with a random suffix, to avoid colliding with failed attempts at the same write."""
    return f"{prefix}-{number:09d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def new_edition(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a new output path under ``target``, and commit it as the latest run if the block succeeds."""
    journal = _open_run_journal(spark, target)
    number = journal.last_number() + 1
    folder_name = unique_folder_name("edition", number)
    yield folders.join_path(target, folder_name)
    journal.write(number, {"folder": folder_name})


def has_committed_run(spark: SparkSession, target: str) -> bool:
    """Return whether any run has been committed to ``target``."""
    return _open_run_journal(spark, target).last_number() > 0


def get_latest_run_folder(spark: SparkSession, target: str) -> str:
    """Return the output directory of the latest run committed to ``target``."""
    journal = _open_run_journal(spark, target)
    entry = journal.read(journal.last_number())
    if entry is None:
        raise FileNotFoundError(f"No run into {target} has been completed.")
    return folders.join_path(target, entry["folder"])


def _open_run_journal(spark: SparkSession, target: str) -> Journal:
    return Journal(spark, folders.join_path(target, "_editions"))
