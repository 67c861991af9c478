"""Shared SimHash helpers: 64-bit fingerprint aggregation, bit masks and skew-resistant comparison within buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.columns import evaluate_once, words_of
from pagetide.operators.skew import salted_join

FINGERPRINT_BITS = 64
TILE_SIDE = 256

_HALF_BITS = FINGERPRINT_BITS // 2


def to_signed_long(mask: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed long."""
    return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def block_masks(num_blocks: int) -> list[int]:
    """Return unsigned masks that split a fingerprint into ``num_blocks`` contiguous blocks of nearly equal width."""
    if not 1 <= num_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"A fingerprint has room for 1 to {FINGERPRINT_BITS} blocks, not {num_blocks}."
        )
    return [
        (1 << FINGERPRINT_BITS * (block + 1) // num_blocks)
        - (1 << FINGERPRINT_BITS * block // num_blocks)
        for block in range(num_blocks)
    ]


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def explode_shingles(
    texts: DataFrame, keys: Sequence[str], shingle_words: int
) -> DataFrame:
    """Return one row per word n-gram of ``text``, with the ``keys`` and a space-separated ``shingle``.

    A text with fewer than ``shingle_words`` words yields a single shingle, which is empty if it has no words.
    """
    # The lambda keeps this step out of the codegen loop over words, which would recompute the keys for every word.
    tokenized = texts.select(
        *keys, evaluate_once(F.col("text"), words_of).alias("words")
    )
    num_shingles = F.greatest(F.size("words") - (shingle_words - 1), F.lit(1))
    word_cols = [f"word_{n}" for n in range(shingle_words)]
    zipped_words = F.arrays_zip(
        *[F.slice("words", n + 1, num_shingles) for n in range(shingle_words)]
    )
    return tokenized.select(
        *keys, F.inline_outer(zipped_words).alias(*word_cols)
    ).select(*keys, F.concat_ws(" ", *word_cols).alias("shingle"))


def aggregate_simhash(
    terms: DataFrame, keys: Sequence[str], term_hash: Column, weight: Column
) -> DataFrame:
    """Compute one SimHash ``fingerprint`` per key by a weighted majority vote on each bit of the term hashes.

    Tied bits are 0, and a key with only null hashes gets fingerprint 0. Weights must be integers that sum to less
    than 2**31 per key, so that each sum can pack two bit counters. A document's terms are co-located, so they are
    partially aggregated in generated code and only one row per document is shuffled.
    """
    bit_pair_mask = (1 << _HALF_BITS) + 1
    packed_sums = [
        F.sum(F.shiftrightunsigned(term_hash, bit).bitwiseAND(bit_pair_mask) * weight)
        for bit in range(_HALF_BITS)
    ]

    def to_majority_bits(packed_sum: Column, bit: Column) -> Column:
        low = packed_sum.bitwiseAND((1 << _HALF_BITS) - 1)
        high = F.shiftrightunsigned(packed_sum, _HALF_BITS)
        low_bit, high_bit = (
            (2 * bit_weight > F.col("tally.total")).cast("long")
            for bit_weight in (low, high)
        )
        return F.call_function(
            "shiftleft", F.shiftleft(high_bit, _HALF_BITS) + low_bit, bit
        )

    weight_sums = F.struct(
        F.array(*packed_sums).alias("pairs"), F.sum(weight).alias("total")
    )
    fingerprint = F.aggregate(
        F.transform("tally.pairs", to_majority_bits),
        F.lit(0).cast("long"),
        lambda acc, x: acc.bitwiseOR(x),
    )
    return (
        terms.groupBy(*keys)
        .agg(weight_sums.alias("tally"))
        .select(*keys, F.coalesce(fingerprint, F.lit(0)).alias("fingerprint"))
    )


def build_comparison_tiles(entries: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Tile the distinct ``member`` values of each bucket (``table``, ``key``) for pairwise comparison.

    Each bucket is hash-partitioned into chunks of about ``side`` members. An output row has ``table`` and two chunks,
    ``left`` and ``right``, which are identical when ``diagonal`` is true. Every pair in a bucket is covered by
    exactly one tile, so skewed buckets are spread across tasks without materializing a row per pair.
    """
    bucket_cols = ["table", "key"]
    bucket_sizes = entries.groupBy(*bucket_cols).count().filter(F.col("count") > 1)
    candidates = salted_join(
        entries,
        bucket_sizes.select(*bucket_cols, F.ceil(F.col("count") / side).alias("lists")),
        bucket_cols,
    )
    chunk_id = F.pmod(F.xxhash64("member"), F.col("lists")).alias("own")
    chunks = candidates.groupBy(*bucket_cols, "lists", chunk_id).agg(
        F.collect_list("member").alias("members")
    )
    replicated = chunks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("lists") - 1))
    )
    grouped_by_tile = replicated.groupBy(
        *bucket_cols, F.least("own", "other"), F.greatest("own", "other")
    )
    return grouped_by_tile.agg(F.collect_list("members").alias("sides")).select(
        "table",
        F.element_at("sides", 1).alias("left"),
        F.element_at("sides", -1).alias("right"),
        (F.size("sides") == 1).alias("diagonal"),
    )
