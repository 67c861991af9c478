"""Test sketch-based approximations against exact results."""

import random
from collections import Counter, defaultdict

import pytest

from pagetide.plans.activity import sketches
from tests.builders import at, write_tables
from tests.comparing import collect_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a domain whose users and page sizes exceed sketch capacity, with users straddling the 5% threshold."""
    rng, row_count = random.Random(5), 60_000
    frequent_users = (
        ["third"] * (row_count // 3)
        + ["just enough"] * (row_count // 20)
        + ["too few"] * (row_count // 25 - 1)
    )
    users = rng.sample(
        frequent_users + [str(n) for n in range(row_count - len(frequent_users))],
        row_count,
    )
    lengths = [int(rng.lognormvariate(8, 2)) for _ in range(row_count)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        domain_pages=[
            ("a", str(n), user, None, at(1 + n % 3)) for n, user in enumerate(users)
        ],
        page_events=[
            {"event_id": str(n), "domain": "a", "rev_len": length}
            for n, length in enumerate(lengths)
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_creator_estimates_are_within_five_percent(spark, data_dir):
    query = """SELECT domain, created_at::DATE AS day, count(*), count(DISTINCT user_id) FROM domain_pages
                   WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY CUBE (domain, day)"""
    exact = {row[:3]: row[3] for row in collect_rows(run_sql(query, data_dir))}
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(sketches.approx_distinct_creators(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_size_quantile_rank_error_is_within_one_percent(spark, data_dir):
    query = """SELECT DISTINCT event_id, domain, performer.user_is_bot, rev_len FROM page_events
                   WHERE domain IS NOT NULL AND rev_len IS NOT NULL ORDER BY rev_len"""
    sizes = defaultdict(list)
    for _, domain, is_bot, size in collect_rows(run_sql(query, data_dir)):
        sizes[domain, is_bot].append(size)
    estimated = collect_rows(sketches.approx_page_size_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in estimated) == Counter(
        (*group, len(values)) for group, values in sizes.items()
    )
    for domain, is_bot, count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, size in enumerate(sizes[domain, is_bot], 1)
                if size == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_heavy_creators_include_all_heavy_hitters_and_exclude_infrequent_users(
    spark, data_dir
):
    page_counts = Counter(
        collect_rows(
            run_sql(
                "SELECT domain, user_id FROM domain_pages WHERE user_id IS NOT NULL",
                data_dir,
            )
        )
    )
    totals = Counter(domain for domain, _ in page_counts.elements())
    estimated = collect_rows(sketches.approx_heavy_creators(spark, data_dir))
    assert {
        key for key, count in page_counts.items() if 20 * count >= totals[key[0]]
    } <= {row[:2] for row in estimated}
    for domain, user_id, estimate, total in estimated:
        assert total == totals[domain]
        assert page_counts[domain, user_id] >= 0.04 * total
        assert abs(estimate - page_counts[domain, user_id]) <= 0.01 * total
