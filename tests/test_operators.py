"""Tests for the generic operators against brute-force Python results, with and without hot-key splitting."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pagetide.operators.graphs import connected_components, resolve_chains
from pagetide.operators.intervals import join_ranges, split_into_disjoint_intervals
from pagetide.operators.key_filter import split_by_bloom_filter
from pagetide.operators.latest import latest_by_key, merge_writes, merge_on_read
from pagetide.operators.ordered import (
    add_window_columns,
    collect_paginated_lists,
    top_per_group,
    collect_ordered_lists,
)
from pagetide.operators.overlap import count_shared_members
from pagetide.operators.repeats import aggregate_with_duplicate_counts
from pagetide.operators.skew import HotKeys, salted_join
from pagetide.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct_of
from pagetide.session import default_settings
from tests.builders import LARGE_DATA_SETTINGS, at, make_df
from tests.comparing import assert_same_rows, collect_rows

ITEM_SCHEMA = struct_of(key=STRING, step=LONG, amount=LONG, note=STRING)
NO_COALESCE_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def items() -> list[tuple]:
    """Return skewed rows: about a third share one hot key and another third have a null key."""
    rng, notes = random.Random(1), ["x", "y", None]
    return [
        (
            rng.choice(["hot", None, f"key {rng.randrange(60)}"]),
            step,
            rng.randrange(4),
            rng.choice(notes),
        )
        for step in rng.sample(range(-500, 5000), 900)
    ]


def sorted_groups(items: list[tuple]) -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for item in sorted(items, key=lambda item: item[1]):
        groups[item[0]].append(item)
    return groups


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        collect_rows(
            df.select(F.spark_partition_id(), *df.columns).toArrow().select([0])
        )
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_window_columns_include_previous_row_running_total_and_group_total(
    spark, items, at_any_size
):
    expected = []
    for group in sorted_groups(items).values():
        running_totals = list(itertools.accumulate(item[2] for item in group))
        previous_rows = [None] + [(step, note) for _, step, _, note in group]
        expected += [
            (*item, previous, total, running_totals[-1])
            for item, previous, total in zip(group, previous_rows, running_totals)
        ]
    assert_same_rows(
        add_window_columns(
            make_df(spark, ITEM_SCHEMA, items),
            ["key"],
            ["step"],
            carry=["note"],
            weight="amount",
        ),
        expected,
    )


def test_ordered_lists_preserve_order_and_nulls(spark, items, at_any_size):
    expected = [
        (key, [item[3] for item in group])
        for key, group in sorted_groups(items).items()
    ]
    assert_same_rows(
        collect_ordered_lists(
            make_df(spark, ITEM_SCHEMA, items), ["key"], ["step"], F.col("note")
        ),
        expected,
    )


def test_paginated_lists_keep_all_items_and_respect_page_size(
    spark, items, at_any_size
):
    expected = [
        (
            key,
            start // 7 + 1,
            len(group),
            [item[3] for item in group[start : start + 7]],
        )
        for key, group in sorted_groups(items).items()
        for start in range(0, len(group), 7)
    ]
    assert_same_rows(
        collect_paginated_lists(
            make_df(spark, ITEM_SCHEMA, items), ["key"], ["step"], F.col("note"), 7
        ),
        expected,
    )


def test_top_per_group(spark, items):
    expected = [
        (*item, rank)
        for group in sorted_groups(items).values()
        for rank, item in enumerate(group[:3], 1)
    ]
    assert_same_rows(
        top_per_group(make_df(spark, ITEM_SCHEMA, items), ["key"], [F.asc("step")], 3),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, items, at_any_size, how):
    df = make_df(spark, ITEM_SCHEMA, items)
    lookup_df = make_df(
        spark,
        struct_of(key=STRING, found=LONG),
        [("hot", 1), ("hot", 2), ("key 3", 3), (None, 4), ("no", 5)],
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark, items):
    df = make_df(spark, ITEM_SCHEMA, items)
    lookup_df = make_df(spark, struct_of(key=STRING, found=LONG), [("hot", 1)])
    with default_settings(spark, NO_COALESCE_SETTINGS):
        assert largest_partition_fraction(df.join(lookup_df, "key", "left")) > 0.3
        assert (
            largest_partition_fraction(salted_join(df, lookup_df, ["key"], "left"))
            < 0.25
        )
        assert (
            largest_partition_fraction(add_window_columns(df, ["key"], ["step"])) < 0.25
        )
    with default_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            largest_partition_fraction(
                add_window_columns(df, ["key"], ["step"]).filter(F.col("key") == "hot")
            )
            < 0.25
        )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=40).select(
        F.when(F.col("id") >= 0, "hot").alias("key")
    )
    with default_settings(spark, NO_COALESCE_SETTINGS):
        joined_df = salted_join(
            duplicates_df,
            make_df(spark, struct_of(key=STRING, found=LONG), [("hot", 1)]),
            ["key"],
        )
        assert largest_partition_fraction(joined_df) < 0.5


def test_no_hot_keys_detected_below_threshold(spark, items):
    assert not HotKeys.of(make_df(spark, ITEM_SCHEMA, items), ["key"])


def test_latest_by_key_keeps_entire_latest_row(spark, items):
    expected = [group[-1] for group in sorted_groups(items).values()]
    assert_same_rows(
        latest_by_key(make_df(spark, ITEM_SCHEMA, items + items), ["key"], ["step"]),
        expected,
    )


def test_merge_on_read_resolves_conflicts_by_order_columns_only(spark, at_any_size):
    existing = [("alone", 1), ("older", 1), ("newer", 9), ("same", 2), ("bare", None)]
    updates = [
        ("older", 3),
        ("older", 4),
        ("newer", 8),
        ("same", 2),
        ("bare", 2),
        ("new", 5),
    ]
    snapshot = [(*row, 0, "stored") for row in existing]
    log = [(*row, 0, None) for row in updates]
    assert_same_rows(
        merge_on_read(
            make_df(spark, ITEM_SCHEMA, snapshot),
            make_df(spark, ITEM_SCHEMA, log),
            ["key"],
            ["step"],
        ),
        [snapshot[0], log[1], snapshot[2], snapshot[3], log[4], log[5]],
    )


def test_merge_writes_matches_merge_on_read(spark):
    existing = [
        ("alone", 1),
        ("older", 1),
        ("newer", 9),
        ("same", 2),
        ("bare", None),
        ("idle", None),
        (None, 1),
    ]
    updates = [
        ("older", 3),
        ("older", 4),
        ("newer", 8),
        ("same", 2),
        ("bare", 2),
        ("new", 5),
        (None, 2),
    ]
    snapshot = make_df(
        spark, ITEM_SCHEMA, [(*row, 0, "stored") for row in existing * 2]
    )
    log = make_df(spark, ITEM_SCHEMA, [(*row, 0, None) for row in updates * 2])
    assert_same_rows(
        merge_writes(snapshot, log, ["key"], ["step"]),
        merge_on_read(snapshot, log, ["key"], ["step"]),
    )


@pytest.mark.parametrize(
    ("words", "most_matches"), [(4096, 110), (2, 5000)], ids=["roomy", "overfull"]
)
def test_bloom_filter_split_keeps_all_rows_with_no_false_negatives(
    spark, monkeypatch, words, most_matches
):
    monkeypatch.setattr("pagetide.operators.key_filter._WORDS", words)
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 50)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["id"])
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.intersect(keys_df).isEmpty()
    assert candidates_df.count() <= most_matches


def test_duplicates_are_counted_in_group_where_they_occur(spark, items):
    seen_keys = set()
    row_counts = Counter()
    duplicate_counts = Counter()
    for key, _, _, note in sorted(items, key=lambda item: item[1]):
        row_counts[note] += 1
        duplicate_counts[note] += key is not None and key in seen_keys
        seen_keys.add(key)
    summary = aggregate_with_duplicate_counts(
        make_df(spark, ITEM_SCHEMA, items), ["note"], "key", ["step"], size=F.count("*")
    )
    assert_same_rows(
        summary,
        [(note, count, duplicate_counts[note]) for note, count in row_counts.items()],
    )


def test_range_join_matches_points_to_all_containing_ranges(spark, at_any_size):
    rng = random.Random(2)
    timestamps = [None] + [
        at(9) + rng.choice([-1, 1]) * timedelta(seconds=10 ** rng.uniform(-3, 10))
        for _ in range(40)
    ]
    points = [
        (point_id, rng.choice([timestamps[1], rng.choice(timestamps)]))
        for point_id in range(200)
    ]
    ranges = [
        (range_id, rng.choice(timestamps), rng.choice(timestamps))
        for range_id in range(80)
    ] + [(80, timestamps[1], timestamps[1])]
    joined_df = join_ranges(
        make_df(spark, struct_of(point=LONG, time=TIMESTAMP), points),
        "time",
        make_df(spark, struct_of(range=LONG, start=TIMESTAMP, end=TIMESTAMP), ranges),
        "start",
        "end",
    )
    expected = [
        (point_id, range_id)
        for (point_id, time), (range_id, start, end) in itertools.product(
            points, ranges
        )
        if time and start and end and start <= time <= end
    ]
    assert_same_rows(joined_df.select("point", "range"), expected)


def test_disjoint_intervals_split_at_valid_range_boundaries(spark, at_any_size):
    microsecond = timedelta(microseconds=1)
    ranges = [
        (at(3), at(6)),
        (at(3), at(6)),
        (at(5), at(5)),
        (at(8), at(9)),
        (at(7), at(4)),
        (None, at(4)),
    ]
    intervals = split_into_disjoint_intervals(
        make_df(spark, struct_of(start=TIMESTAMP, end=TIMESTAMP), ranges),
        "start",
        "end",
    )
    first_range_splits = [
        (at(3), at(5) - microsecond),
        (at(5), at(5)),
        (at(5) + microsecond, at(6)),
    ]
    assert_same_rows(
        intervals,
        [
            *first_range_splits,
            (at(6) + microsecond, at(8) - microsecond),
            (at(8), at(9)),
        ],
    )


@pytest.mark.parametrize("block_size", [4, 1024])
def test_count_shared_members(spark, block_size):
    rng = random.Random(3)
    memberships = {
        (rng.choice([0, rng.randrange(90)]), f"g{rng.choice([0, rng.randrange(14)])}")
        for _ in range(500)
    }
    members = {
        group: {member for member, member_group in memberships if member_group == group}
        for _, group in memberships
    }
    expected = [
        (a, b, len(members[a] & members[b]))
        for a, b in itertools.combinations(sorted(members), 2)
    ]
    counts_df = count_shared_members(
        make_df(spark, struct_of(member=LONG, group=STRING), memberships),
        "member",
        "group",
        block_size,
    )
    assert_same_rows(counts_df, [row for row in expected if row[2]])


@pytest.mark.parametrize("links_per_batch", ["8", "10000"])
def test_connected_components_of_chain_star_and_cycle(spark, links_per_batch):
    chain = [(n, n + 1) for n in range(60)]
    star = [(100, n) for n in range(101, 160)]
    cycle = [(200, 201), (201, 200)]
    edges = random.Random(4).sample(chain + star + cycle, 121)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        labels = collect_rows(
            connected_components(make_df(spark, struct_of(a=LONG, b=LONG), edges))
        )
    components = {
        frozenset(node for node, label in labels if label == component)
        for _, component in labels
    }
    assert components == {
        frozenset(range(61)),
        frozenset(range(100, 160)),
        frozenset([200, 201]),
    }
    assert len(labels) == 123


def test_chains_of_any_length_resolve_and_cycles_do_not(spark):
    chain = [("a", n, n + 1, n == 40) for n in range(41)]
    cyclic_edges = [
        ("b", node, target, False)
        for node, target in {0: 1, 1: 2, 2: 3, 3: 1, 9: 9}.items()
    ]
    edges_df = make_df(
        spark,
        struct_of(site=STRING, node=LONG, target=LONG, is_final=BOOLEAN),
        chain + cyclic_edges,
    )
    resolved_df = resolve_chains(edges_df, ["site"])
    assert_same_rows(
        resolved_df.filter("is_final"), [("a", n, 41, True, 41 - n) for n in range(41)]
    )
    assert_same_rows(
        resolved_df.filter("not is_final").select("site", "node"),
        [edge[:2] for edge in cyclic_edges],
    )
