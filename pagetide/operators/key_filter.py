"""Bloom filtering to avoid shuffling a large table for a join that matches few of its rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words (4 MB), regardless of the number of keys.
_WORDS = 2**19
# Offsets of the 6-bit slices of a key's hash. Each slice selects one bit in the key's word.
_HASH_BIT_OFFSETS = (32, 40, 48)


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df``, without shuffling it, into rows that may match ``build_df`` and rows that definitely do not.

    The build-side keys are broadcast as a Bloom filter of bounded size. It has no false negatives, but its false
    positive rate grows as it fills, so an exact join must follow. Key types must be the same on both sides.
    """
    key_hash = F.xxhash64(*key_cols)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(_WORDS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_BIT_OFFSETS
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )

    bloom_filter = build_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    probed = probe_df.join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    may_match = F.coalesce("filter_bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed.filter(may_match).select(probe_df.columns), probed.filter(
        ~may_match
    ).select(probe_df.columns)
