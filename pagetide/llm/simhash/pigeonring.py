"""The pigeonring filter for Hamming distance (Qin and Xiao, "Pigeonring", 2018).

Treat the m segments of two fingerprints as a ring. If they differ in at most r bits, there is a starting segment
such that the first l segments differ in at most l * r / m bits, for every l. The leading segments whose threshold is
below one bit must match exactly and serve as a join key; the rest of the chain prunes the candidate pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagetide.llm.batches import lengths_to_offsets, concat_ranges, iter_slices
from pagetide.llm.simhash.bits import FINGERPRINT_BITS, block_masks, to_signed_long

_PAIRS_PER_BATCH = 2**19


class Pigeonring:
    """Pigeonring filter for a fixed radius. The default segment count is chosen so each key spans three segments."""

    def __init__(self, radius: int, segments: int | None = None):
        self.radius = radius
        self.segments = (
            min(3 * radius + 1, FINGERPRINT_BITS) if segments is None else segments
        )
        if not 0 <= radius < self.segments:
            raise ValueError(
                f"The radius must be from 0 to one less than the number of segments, not {radius}."
            )
        self.masks = np.array(block_masks(self.segments), np.uint64)
        self.budgets = [
            length * radius // self.segments for length in range(1, self.segments + 1)
        ]
        self.key_length = self.budgets.count(0)

    def key_masks(self) -> list[int]:
        """Return the join key mask for each starting segment: the bits that must match in a viable chain."""
        return [
            to_signed_long(int(np.roll(self.masks, -start)[: self.key_length].sum()))
            for start in range(self.segments)
        ]

    def viable(self, diff_bits: np.ndarray, start_segments: np.ndarray) -> np.ndarray:
        """Return the indices of key-matched pairs for which every proper chain prefix is within its threshold."""
        candidates = np.arange(len(diff_bits))
        distances = np.zeros(len(diff_bits), np.uint8)
        for offset in range(self.key_length, self.segments - 1):
            distances = distances + np.bitwise_count(
                diff_bits[candidates]
                & np.roll(self.masks, -offset)[start_segments[candidates]]
            )
            is_viable = distances <= self.budgets[offset]
            candidates = candidates[is_viable]
            distances = distances[is_viable]
        return candidates

    def spanning_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each slice of tiles, yield the edges (``a``, ``b``) of a forest connecting all pairs within the radius."""
        for batch in batches:
            left_sizes, right_sizes = (
                pc.list_value_length(batch[side]).to_numpy()
                for side in ("left", "right")
            )
            for tiles in iter_slices(
                batch, left_sizes.astype(np.int64) * right_sizes, _PAIRS_PER_BATCH
            ):
                a, b, start_segments = _generate_candidate_pairs(tiles)
                diff_bits = (a ^ b).view(np.uint64)
                candidates = self.viable(diff_bits, start_segments)
                matches = candidates[
                    np.bitwise_count(diff_bits[candidates]) <= self.radius
                ]
                yield pa.record_batch(
                    _reduce_to_star_edges(a[matches], b[matches]), ["a", "b"]
                )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    left_tile_ids = pc.list_parent_indices(tiles["left"]).to_numpy()
    right_sizes = pc.list_value_length(tiles["right"]).to_numpy()
    pair_counts = right_sizes[left_tile_ids]
    a = np.repeat(tiles["left"].flatten().to_numpy(), pair_counts)
    b = (
        tiles["right"]
        .flatten()
        .to_numpy()[
            concat_ranges(lengths_to_offsets(right_sizes)[left_tile_ids], pair_counts)
        ]
    )
    tile_ids = np.repeat(left_tile_ids, pair_counts)
    dedup_mask = (a < b) | ~tiles["diagonal"].to_numpy(zero_copy_only=False)[tile_ids]
    return a[dedup_mask], b[dedup_mask], tiles["table"].to_numpy()[tile_ids[dedup_mask]]


def _reduce_to_star_edges(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Reduce each connected component to a star, with one edge from its minimum node to every other node."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    is_leaf = nodes[root] != nodes
    return [nodes[root[is_leaf]], nodes[is_leaf]]
