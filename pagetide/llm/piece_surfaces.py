"""Vectorized decoding of SentencePiece token IDs using an ID-to-bytes lookup table."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from pagetide.llm.batches import (
    array_from_buffers,
    get_array_buffers,
    lengths_to_offsets,
)

# Name under which a model file stores custom normalization rules.
_USER_DEFINED_RULE_NAME = b"user_defined"


class PieceSurfaces:
    """Lookup table of each ID's decoded bytes, mid-text and at the start, where the whitespace marker is dropped."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        ids = range(model.get_piece_size())
        prefix_ids = model.encode("a")
        prefix, *prefixed_texts = model.decode(
            [prefix_ids, *[[*prefix_ids, i] for i in ids]], num_threads=1
        )
        mid_text_bytes = [text.removeprefix(prefix).encode() for text in prefixed_texts]
        text_start_bytes = [
            text.encode() for text in model.decode([[i] for i in ids], num_threads=1)
        ]
        for i in filter(model.is_byte, ids):
            mid_text_bytes[i] = text_start_bytes[i] = bytes(
                [int(model.id_to_piece(i).strip("<>"), 16)]
            )
        self._bytes = pa.array(mid_text_bytes + text_start_bytes, pa.binary())
        # An empty piece affects how adjacent pieces are decoded, and custom rules can span any pieces.
        has_custom_rules = _USER_DEFINED_RULE_NAME in model.serialized_model_proto()
        self._needs_context = (
            pc.binary_length(self._bytes).to_numpy() == 0
        ) | has_custom_rules

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of IDs, falling back to SentencePiece for invalid UTF-8 and context-dependent pieces."""
        indices = id_lists.flatten().to_numpy().copy()
        bounds = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        vocab_size = self._model.get_piece_size()
        if indices.min(initial=0) < 0 or indices.max(initial=0) >= vocab_size:
            raise ValueError(f"The model has only the ids from 0 to {vocab_size - 1}.")
        indices[bounds[:-1][np.diff(bounds) > 0]] += vocab_size
        data, offsets = get_array_buffers(self._bytes.take(indices))
        try:
            texts = array_from_buffers(data, offsets[bounds], pa.binary()).cast(
                pa.string()
            )
        except pa.ArrowInvalid:
            return self._by_library(id_lists)
        fallback_rows = (
            np.searchsorted(
                bounds, np.flatnonzero(self._needs_context[indices]), "right"
            )
            - 1
        )
        needs_fallback = pa.array(
            np.bincount(fallback_rows, minlength=len(id_lists)) > 0
        )
        return pc.replace_with_mask(
            texts, needs_fallback, self._by_library(id_lists.filter(needs_fallback))
        )

    def _by_library(self, id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [self._model.decode(ids.values.to_numpy().tolist()) for ids in id_lists],
            pa.string(),
        )
