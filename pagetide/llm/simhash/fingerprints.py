"""Weighted SimHash fingerprints and Hamming radius search, using only built-in Spark functions.

The search follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.columns import evaluate_once, complex_literal, sanitize_text
from pagetide.llm.simhash.bits import (
    FINGERPRINT_BITS,
    TILE_SIDE,
    block_masks,
    hamming_distance,
    explode_shingles,
    to_signed_long,
    build_comparison_tiles,
    aggregate_simhash,
)
from pagetide.operators.skew import salted_join

MAX_TERM_WEIGHT = 24


def fingerprint_texts(
    df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    shingle_words: int = 2,
) -> DataFrame:
    """Return the ``keys`` and 64-bit ``fingerprint`` of each document. Texts that share most terms differ in few bits.

    A term is a lowercase shingle of ``shingle_words`` words. Each occurrence is weighted by the term's length, capped
    at ``MAX_TERM_WEIGHT``. Length is a proxy for rarity and, unlike corpus frequency, gives a text the same
    fingerprint in every corpus.

    Null texts and texts without words get fingerprint 0. Rows with equal keys, including null keys, are aggregated
    as one document, so duplicating a document does not change its fingerprint. Other columns are dropped.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = explode_shingles(
        df.select(*keys, F.lower(sanitize_text(text_col))).toDF(*key_aliases, "text"),
        key_aliases,
        shingle_words,
    )
    weight = F.least(F.length("shingle"), F.lit(MAX_TERM_WEIGHT))
    weighted_hashes = terms.select(
        *key_aliases, F.xxhash64("shingle").alias("hash"), weight.alias("weight")
    )
    return aggregate_simhash(
        weighted_hashes, key_aliases, F.col("hash"), F.col("weight")
    ).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_neighbours(
    fingerprints: DataFrame,
    radius: int = 3,
    num_blocks: int = 6,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """For each distinct ``fingerprint``, find all others within Hamming distance ``radius``.

    When split into ``num_blocks`` blocks, neighbours match on at least ``num_blocks - radius`` of them. There is one
    table per combination of that many blocks, keyed by their bits (the permuted prefix), and only fingerprints that
    share a key are compared. More blocks give more tables with longer keys; the defaults give 20 with 31 to 33 bits.

    ``neighbours`` is an array of structs with a ``fingerprint`` and its ``documents`` count. It may be split across
    rows, with each neighbour appearing once. Nulls and fingerprints without neighbours are omitted.
    """
    if not 0 <= radius < num_blocks:
        raise ValueError(
            f"The radius must be from 0 to one less than the {num_blocks} blocks, not {radius}."
        )
    key_masks = [
        to_signed_long(sum(blocks))
        for blocks in combinations(block_masks(num_blocks), num_blocks - radius)
    ]
    key_masks_col = complex_literal(key_masks, "array<long>")
    entries = _count_documents_by_fingerprint(fingerprints).select(
        F.struct("fingerprint", "documents").alias("member"),
        F.posexplode(
            F.array(
                *[F.col("fingerprint").bitwiseAND(mask) for mask in key_masks]
            ).cast("array<long>")
        ),
    )

    def match_probe(probe: Column, candidates: Column) -> Column:
        def is_first_match(candidate: Column) -> Column:
            diff_bits = probe["fingerprint"].bitwiseXOR(candidate["fingerprint"])
            first_table = (
                F.array_position(
                    F.transform(
                        key_masks_col, lambda mask: mask.bitwiseAND(diff_bits) == 0
                    ),
                    True,
                )
                - 1
            )
            return hamming_distance(
                probe["fingerprint"], candidate["fingerprint"]
            ).between(1, radius) & (first_table == F.col("table"))

        return F.struct(
            probe["fingerprint"].alias("fingerprint"),
            F.filter(candidates, is_first_match).alias("neighbours"),
        )

    def match_tile(probes_col: str, candidates_col: str) -> Column:
        matches = evaluate_once(
            F.col(candidates_col),
            lambda members: F.transform(
                probes_col, lambda probe: match_probe(probe, members)
            ),
        )
        return F.filter(matches, lambda row: F.size(row["neighbours"]) > 0)

    left_matches = match_tile("left", "right")
    right_matches = match_tile("right", "left")
    tiles = build_comparison_tiles(entries.toDF("member", "table", "key"), tile_side)
    return tiles.select(
        F.inline(
            F.when(F.col("diagonal"), left_matches).otherwise(
                F.concat(left_matches, right_matches)
            )
        )
    )


def count_links(
    fingerprints: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Add or replace ``n_links``, the number of other rows within the Hamming radius, including exact matches.

    The count is null for a null fingerprint. ``fingerprints`` is scanned several times, so materialize it first.
    """
    neighbour_doc_count = F.aggregate(
        "neighbours.documents", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    neighbour_counts = find_neighbours(fingerprints, radius, num_blocks).select(
        "fingerprint", neighbour_doc_count
    )
    grouped_counts = (
        _count_documents_by_fingerprint(fingerprints)
        .union(neighbour_counts)
        .groupBy("fingerprint")
    )
    link_counts = grouped_counts.agg((F.sum("documents") - 1).alias("n_links"))
    rows = fingerprints.drop("n_links").select(
        "fingerprint", F.struct("*").alias("row")
    )
    return salted_join(rows, link_counts, ["fingerprint"], "left").select(
        "row.*", "n_links"
    )


def _count_documents_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    return (
        fingerprints.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.count("*").alias("documents"))
    )
