"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM using the Nystroem approximation."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagetide.llm.batches import get_array_buffers, lengths_to_offsets, concat_ranges
from pagetide.llm.linear import fit_linear, squared_hinge

_CODE_BITS = 19
_CODES_PER_BATCH = 2**15


class SubsequenceKernel:
    """String similarity based on shared subsequences of the given ``lengths``, including start and end markers.

    An occurrence may skip up to ``max_gap`` characters, and each skip multiplies its weight by ``decay``. A string's
    occurrence weights are L2-normalized. Subsequences are identified by a 19-bit hash.
    """

    def __init__(
        self, lengths: Sequence[int] = (3, 4), decay: float = 0.7, max_gap: int = 2
    ):
        self.lengths = tuple(lengths)
        self.decay = decay
        self.max_gap = max_gap
        self._layouts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def matrix(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between strings and landmarks, using an inverted index of the landmarks."""
        hashed = self._hashed(landmarks)
        blocks = [
            np.broadcast_arrays(rows, codes, weights[:, None])
            for rows, codes, weights in hashed
        ]
        landmark_ids, landmark_codes, landmark_weights = (
            np.concatenate([block[k].ravel() for block in blocks]) for k in range(3)
        )
        code_order = np.argsort(landmark_codes)
        offsets = np.zeros(2**_CODE_BITS + 1, np.int32)
        np.add.at(offsets, landmark_codes + 1, np.int32(1))
        np.cumsum(offsets, out=offsets)
        result = np.zeros((len(strings), len(landmarks)))
        for rows, codes, weights in self._hashed(strings):
            match_counts = (offsets[codes + 1] - offsets[codes]).ravel()
            postings = code_order[concat_ranges(offsets[codes].ravel(), match_counts)]
            flat_indices = (
                np.repeat(
                    np.tile(np.arange(len(rows)) * len(landmarks), len(weights)),
                    match_counts,
                )
                + landmark_ids[postings]
            )
            products = (
                np.repeat(np.repeat(weights, len(rows)), match_counts)
                * landmark_weights[postings]
            )
            result[rows] = np.bincount(
                flat_indices, products, len(rows) * len(landmarks)
            ).reshape(len(rows), -1)
        return result

    def weighted_sum(
        self, strings: pa.Array, landmarks: pa.Array, coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute ``matrix(strings, landmarks) @ coefficients`` at a per-string cost independent of landmark count."""
        feature_weights = np.zeros(2**_CODE_BITS, np.float32)
        for rows, codes, weights in self._hashed(landmarks):
            np.add.at(
                feature_weights,
                codes.ravel(),
                np.outer(weights, coefficients[rows]).astype(np.float32).ravel(),
            )
        result = np.zeros(len(strings))
        for rows, codes, weights in self._hashed(strings):
            result[rows] = np.einsum("o,or->r", weights, feature_weights.take(codes))
        return result

    def _hashed(
        self, strings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, hash codes (occurrence x string) and occurrence weights per batch of equal-length strings."""
        marked = pc.binary_join_element_wise("^", strings, "$", "")
        code_points = np.frombuffer(
            get_array_buffers(marked)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        sizes = pc.utf8_length(marked).to_numpy()
        offsets = lengths_to_offsets(sizes)
        for size in np.unique(sizes).tolist():
            positions, weights = self._layout(size)
            same_size_rows = np.flatnonzero(sizes == size)
            for rows in np.array_split(
                same_size_rows,
                -(-len(same_size_rows) * max(len(weights), 1) // _CODES_PER_BATCH),
            ):
                char_hashes = np.zeros((size + 1, len(rows)), np.uint32)
                char_hashes[:size] = code_points[
                    offsets[rows] + np.arange(size)[:, None]
                ]
                codes = np.zeros((len(weights), len(rows)), np.uint32)
                for position in positions.T:
                    char_hashes = (char_hashes ^ char_hashes >> 15) * np.uint32(
                        0x9E3779B1
                    )
                    codes += char_hashes[position]
                yield rows, codes >> 32 - _CODE_BITS, weights

    def _layout(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each subsequence's positions and weight for this string size. Shorter ones are padded with ``size``."""
        if size not in self._layouts:
            subsequences = [
                (first, *rest)
                for length in self.lengths
                for first in range(size)
                for rest in combinations(
                    range(first + 1, min(size, first + length + self.max_gap)),
                    length - 1,
                )
            ]
            weights = np.array(
                [
                    self.decay ** (indices[-1] - indices[0] + 1 - len(indices))
                    for indices in subsequences
                ]
            )
            width = max(self.lengths)
            positions = np.array(
                [
                    [*indices, *[size] * (width - len(indices))]
                    for indices in subsequences
                ],
                int,
            ).reshape(-1, width)
            self._layouts[size] = positions, (weights / np.linalg.norm(weights)).astype(
                np.float32
            )
        return self._layouts[size]


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM whose decision function is a weighted sum of kernel values between a string and the landmarks."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        strings: pa.Array,
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> "KernelMachine":
        """Train a linear SVM in the feature space spanned by the landmarks (Williams and Seeger, 2001)."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        linear_model = fit_linear(
            kernel.matrix(strings, landmarks) @ whitening,
            labels,
            costs,
            squared_hinge,
            penalty=1.0,
        )
        return cls(
            kernel, landmarks, whitening @ linear_model.weights, linear_model.bias
        )

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return decision values: about 1 or more for strings resembling class 1, about -1 or less for class 0."""
        return (
            self.kernel.weighted_sum(strings, self.landmarks, self.coefficients)
            + self.bias
        )
