"""Feature extraction for the two co-training views of a document: text content and page metadata."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.llm.batches import (
    Words,
    array_from_buffers,
    get_array_buffers,
    map_slices,
)
from pagetide.llm.columns import evaluate_once, sanitize_text
from pagetide.llm.linear import LinearModel

METADATA_BUCKETS = 256

_WORD_BUCKET_BITS = 8
# Byte ranges that each form one character class: digits, uppercase letters, lowercase letters and non-ASCII bytes.
_CHARACTER_CLASSES = [(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)]
_REPEAT_LAGS = (1, 2, 3)
_SLICE_BYTES = 2 * 2**20


def content_view(text: Column) -> Column:
    """Extract the full text's character-class, hashed-word and repeated-word frequencies, quantized to a byte each."""
    return map_slices(
        sanitize_text(text), _extract_content_features, "binary", _SLICE_BYTES
    )


def content_margin(text: Column, model: LinearModel) -> Column:
    """Compute the model's margin on a text's content view. Features stay in Python, so a task needs only one worker."""

    def compute_margins(texts: pa.Array) -> pa.Array:
        return pa.array(model.margins(content_matrix(_extract_content_features(texts))))

    return map_slices(sanitize_text(text), compute_margins, "double", _SLICE_BYTES)


def content_matrix(views: pa.Array) -> np.ndarray:
    """Decode content views into a feature matrix with values in [0, 1]."""
    return get_array_buffers(views)[0].reshape(len(views), -1) / 255


def metadata_view(lang: Column, source: Column, text: Column) -> Column:
    """Hash a page's language, source, size and layout into feature buckets, independently of its vocabulary."""

    def hash_features(text: Column) -> Column:
        n_bytes = F.octet_length(text)
        n_lines, n_segments = (
            n_bytes - F.octet_length(F.replace(text, F.lit(sep), F.lit(""))) + 1
            for sep in "\n "
        )
        features = {
            "lang": [lang],
            "source": [source],
            "size": [F.floor(F.log2(n_bytes + 1))],
            "lines": [F.floor(F.log2(n_lines))],
            "line_length": [F.floor(2 * F.log2(n_bytes / n_lines + 1))],
            "spacing": [lang, F.floor(8 * F.log2(n_bytes / n_segments + 1))],
        }
        hashes = [F.hash(F.lit(name), *values) for name, values in features.items()]
        return F.array_distinct(
            F.array(*[F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes])
        )

    return evaluate_once(sanitize_text(text), hash_features)


def metadata_matrix(views: pa.Array) -> np.ndarray:
    """Convert metadata views into a multi-hot feature matrix with one column per hash bucket."""
    matrix = np.zeros((len(views), METADATA_BUCKETS))
    matrix[pc.list_parent_indices(views).to_numpy(), views.flatten().to_numpy()] = 1
    return matrix


def _extract_content_features(texts: pa.Array) -> pa.Array:
    data, offsets = get_array_buffers(texts)
    byte_classes = _build_byte_class_lookup()
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    class_freqs = (
        byte_counts
        @ np.eye(byte_classes.max() + 1)[byte_classes]
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = Words.split(texts)
    row_ids = words.owners()
    n_buckets = 2**_WORD_BUCKET_BITS
    buckets = _hash_words_to_buckets(pc.utf8_lower(words.distinct))[words.index]
    counts = [
        np.bincount(
            row_ids.astype(np.int64) * n_buckets + buckets,
            minlength=len(texts) * n_buckets,
        ).reshape(-1, n_buckets)
    ]
    for lag in _REPEAT_LAGS:
        is_repeat = (words.index[lag:] == words.index[:-lag]) & (
            row_ids[lag:] == row_ids[:-lag]
        )
        counts.append(np.bincount(row_ids[lag:][is_repeat], minlength=len(texts)))

    # The square-root transform stabilizes variance across rare and common features.
    freqs = np.column_stack(
        [class_freqs, np.column_stack(counts) / np.diff(words.bounds)[:, None]]
    )
    quantized = np.rint(255 * np.sqrt(freqs)).astype(np.uint8)
    return array_from_buffers(
        quantized.ravel(), np.arange(len(texts) + 1) * quantized.shape[1], pa.binary()
    )


def _build_byte_class_lookup() -> np.ndarray:
    """Map each byte value to a character class id. Each punctuation mark and control character has its own class."""
    representative = np.arange(256)
    for first, last in _CHARACTER_CLASSES:
        representative[first : last + 1] = first
    return np.unique(representative, return_inverse=True)[1]


def _hash_words_to_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word to a bucket by mixing every byte with its position in the word and summing the results."""
    data, offsets = get_array_buffers(words)
    positions = (
        np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    ).astype(np.uint32)
    mixed = (positions << 8 | data) * np.uint32(0x9E3779B1)
    prefix_sums = np.cumsum(
        np.append(np.uint32(0), (mixed ^ mixed >> 15) * np.uint32(0x85EBCA6B)),
        dtype=np.uint32,
    )
    return np.diff(prefix_sums[offsets]) >> 32 - _WORD_BUCKET_BITS
