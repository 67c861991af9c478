"""Utilities for processing Arrow batches in size-bounded slices within a Spark task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 8 * 2**20
BATCH_BYTES = 4 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``BATCH_BYTES``, unless a limit is already configured.

    By default a batch of texts can reach 64 MB, and a task holds several copies: queued on the heap, as Arrow
    vectors, in the socket buffer and in Python. This setting does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def iter_slices(batch, row_sizes: np.ndarray, target_size: int) -> Iterator:
    """Yield slices of an array or batch whose ``row_sizes`` sum to less than ``target_size`` plus one row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // target_size, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(row_sizes)]):
        yield batch.slice(start, end - start)


def map_slices(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a non-null string or binary column in slices of about ``slice_bytes`` bytes."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            input_type = (
                pa.binary()
                if batch.type in (pa.binary(), pa.large_binary())
                else pa.string()
            )
            for batch_slice in iter_slices(
                batch, pc.binary_length(batch).to_numpy(), slice_bytes
            ):
                yield func(batch_slice.cast(input_type))

    return F.arrow_udf(apply_to_slices, return_type)(values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_array_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets into that view."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from ``data`` and byte ``offsets`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Texts stored as dictionary-encoded words, so expensive operations run once per distinct word.

    The words of text ``t`` are ``distinct[index[bounds[t]:bounds[t + 1]]]``.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, dropping it. Empty texts and leading or trailing whitespace yield empty words."""
        word_lists = pc.ascii_split_whitespace(texts)
        return cls._of(word_lists.values, word_lists.offsets.to_numpy())

    @classmethod
    def cut(
        cls,
        texts: pa.Array,
        should_split: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> "Words":
        """Split losslessly before spaces. ``should_split`` receives the bytes before and after each interior space."""
        data, offsets = get_array_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        space_indices = np.flatnonzero(
            (data == ord(" ")) & ~is_boundary[:-1] & ~is_boundary[1:]
        )
        is_boundary[space_indices] = should_split(
            data[space_indices - 1], data[space_indices + 1]
        )
        word_offsets = np.flatnonzero(is_boundary)
        return cls._of(
            array_from_buffers(data, word_offsets, pa.string()),
            np.searchsorted(word_offsets, offsets),
        )

    @classmethod
    def _of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def owners(self) -> np.ndarray:
        """Return the parent text index of each entry in ``index``."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def join_back(self, word_values: pa.Array) -> pa.Array:
        """Concatenate the binary values of each text's words. ``word_values`` must be aligned with ``distinct``."""
        data, offsets = get_array_buffers(word_values.take(self.index))
        return array_from_buffers(data, offsets[self.bounds], pa.binary())
