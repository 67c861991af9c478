"""Tests for SimHash fingerprints, both neighbour searches and near-duplicate removal against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm.simhash.bits import to_signed_long, build_comparison_tiles
from pagetide.llm.simhash.fingerprints import (
    MAX_TERM_WEIGHT,
    count_links,
    find_neighbours,
    fingerprint_texts,
)
from pagetide.llm.simhash.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from pagetide.llm.simhash.pigeonring import Pigeonring
from pagetide.session import default_settings
from tests.builders import LARGE_DATA_SETTINGS
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_from_texts,
    prose,
    table,
)


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints that form chains and dense clusters by flipping bits of earlier ones."""
    rng, fingerprints = random.Random(0), [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return [to_signed_long(fingerprint) for fingerprint in fingerprints]


def test_weighted_simhash_matches_brute_force(spark):
    def compute_expected_fingerprint(text: str | None) -> int:
        terms = brute_force.shingles((text or "").lower(), 2)
        return to_signed_long(
            brute_force.simhash(
                terms, [min(len(term), MAX_TERM_WEIGHT) for term in terms]
            )
        )

    docs_df = make_documents_from_texts(spark, EDGE_CASE_TEXTS)
    fingerprints_df = fingerprint_texts(docs_df.union(docs_df))
    assert_same_rows(
        fingerprints_df,
        [
            (n, compute_expected_fingerprint(text))
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    assert "Python" not in get_physical_plan(fingerprints_df)


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (4, 5)])
def test_block_tables_find_each_neighbour_exactly_once(spark, radius, blocks):
    values = generate_clustered_fingerprints(150)
    with default_settings(spark, LARGE_DATA_SETTINGS):
        neighbours_df = find_neighbours(
            table(spark, "fingerprint long", zip(values)), radius, blocks, tile_side=8
        )
        assert_same_rows(
            neighbours_df.select("fingerprint", F.explode("neighbours.fingerprint")),
            [
                (a, b)
                for a in values
                for b in values
                if 0 < brute_force.hamming_distance(a, b) <= radius
            ],
        )


def test_link_counts_include_exact_and_near_duplicates(spark, at_any_size):
    fingerprints_df = table(
        spark,
        "fingerprint long, n_links string",
        [(value, "old") for value in (0, 0, 7, 15, -1, None)],
    )
    expected = [(0, 2), (0, 2), (7, 3), (15, 1), (-1, 0), (None, None)]
    assert_same_rows(
        count_links(fingerprints_df).select("fingerprint", "n_links"), expected
    )


def test_skewed_bucket_is_split_into_small_tiles(spark):
    entries_df = spark.range(400).select(
        F.lit(0).alias("table"), F.lit(0).alias("key"), F.col("id").alias("member")
    )
    tile_sizes = collect_rows(
        build_comparison_tiles(entries_df, side=20).select(
            F.size("left"), F.size("right"), "diagonal"
        )
    )
    assert max(max(left, right) for left, right, _ in tile_sizes) < 40
    pair_counts = [
        left * (left - 1) // 2 if diagonal else left * right
        for left, right, diagonal in tile_sizes
    ]
    assert sum(pair_counts) == 400 * 399 // 2


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_pigeonring_filter_has_no_false_negatives_and_few_false_positives(radius):
    def passes_filter(xor_values: list[int]) -> np.ndarray:
        bits = np.array(xor_values, np.uint64)
        passed = np.zeros(len(xor_values), bool)
        for start, mask in enumerate(ring.key_masks()):
            key_matches = np.flatnonzero(bits & np.uint64(mask % 2**64) == 0)
            passed[
                key_matches[
                    ring.viable(bits[key_matches], np.full(len(key_matches), start))
                ]
            ] = True
        return passed

    ring, rng = Pigeonring(radius), random.Random(0)
    assert passes_filter(
        [sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(5000)]
    ).all()
    # For radius <= 1, at most one segment lies outside the key, so no chain filter runs before the full distance check.
    if radius > 1:
        assert (
            passes_filter(
                [rng.getrandbits(64) & ~ring.key_masks()[0] for _ in range(5000)]
            ).mean()
            < 0.01
        )


def test_components_match_brute_force_with_skewed_buckets(spark):
    values = generate_clustered_fingerprints(300)
    with default_settings(spark, LARGE_DATA_SETTINGS):
        linked_df = link_fingerprints(
            spark.createDataFrame(zip(values), "fingerprint long"), 2, tile_side=8
        )
        labels = dict(collect_rows(linked_df))
    components = [
        frozenset(n for n, other in enumerate(values) if labels[other] == labels[value])
        for value in values
    ]
    assert components == brute_force.connected_components(values, 2)


def test_near_duplicate_groups_match_brute_force_on_edge_case_rows(spark):
    long_text = prose(5, words=3000)
    rows = [
        *EDGE_CASE_ROWS,
        (21, long_text + " more", None, None, None),
        (20, long_text.upper(), None, None, None),
    ]
    distinct_docs = list(
        dict.fromkeys((doc_id, text or "") for doc_id, text, *_ in rows)
    )
    fingerprints = [brute_force.shingle_fingerprint(text) for _, text in distinct_docs]
    components = brute_force.connected_components(fingerprints, 2)
    component_ids = [
        min({distinct_docs[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    assert component_ids[-2:] == [20, 20]
    assert_same_rows(
        group_near_duplicates(make_documents(spark, rows)).select(
            "doc_id", "fingerprint", "component_id"
        ),
        [
            (doc_id, to_signed_long(value), component_id)
            for (doc_id, _), value, component_id in zip(
                distinct_docs, fingerprints, component_ids
            )
        ],
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert Counter(
        doc_id for (doc_id,) in collect_rows(deduplicated_df.select("doc_id"))
    ) == Counter([0, *range(3, 12), 10, None])


def test_empty_input_returns_no_rows(no_docs):
    assert count_links(fingerprint_texts(no_docs)).isEmpty()
    assert drop_near_duplicates(no_docs).isEmpty()
