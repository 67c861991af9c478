"""Byte-level BPE encoding that produces the same token IDs as the tokenizers library, several times faster.

The tokenizer file's vocabulary is loaded into tiktoken, and each distinct word in a slice of texts is encoded once.
"""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from pagetide.llm.batches import Words, array_from_buffers, get_array_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Split pattern used by the ByteLevel pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes stored as-is in the tokenizer file. All others are mapped to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Delimits the words in a slice. It cannot occur within a word because texts are split before the space it contains.
_SEPARATOR = "[ x]"


def load_encoding(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer file, by default from ``TOKENIZER_DIR``. Its added tokens are recognised in input text."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer whose ids follow the order of its merges."
        )
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    to_latin1 = {256 + i: byte for i, byte in enumerate(non_printable_bytes)}
    added_tokens = {
        token["content"]: token["id"] for token in tokenizer["added_tokens"]
    }
    vocab = tokenizer["model"]["vocab"]
    ranks = {
        token.translate(to_latin1).encode("latin-1"): i
        for token, i in vocab.items()
        if token not in added_tokens
    }
    special_tokens = {
        **added_tokens,
        _SEPARATOR: max([*vocab.values(), *added_tokens.values()]) + 1,
    }
    return tiktoken.Encoding(
        path,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_texts(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.Array:
    """Encode each text as a binary value of packed little-endian uint32 token IDs."""
    # Safe to split here: the pattern always starts a new match at a space followed by non-whitespace.
    words = Words.cut(
        texts,
        lambda _, after: (after > ord(" "))
        & ~np.isin(after, _MULTIBYTE_SPACE_LEAD_BYTES),
    )
    delimited = (
        get_array_buffers(pc.binary_join_element_wise(words.distinct, "", _SEPARATOR))[
            0
        ]
        .tobytes()
        .decode()
    )
    ids = encoding.encode_to_numpy(_SEPARATOR + delimited, allowed_special="all")
    separator_indices = np.flatnonzero(ids == encoding.max_token_value)
    offsets = 4 * (separator_indices - np.arange(len(separator_indices)))
    return words.join_back(
        array_from_buffers(
            np.delete(ids, separator_indices).astype("<u4"), offsets, pa.binary()
        )
    )


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [tokenizer["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[name]
        for token in tokenizer["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    return not any(unsupported) and merged_ids == sorted(set(merged_ids))
