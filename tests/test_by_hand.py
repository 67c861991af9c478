"""Edge-case tests for queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from pagetide.catalog import QUERIES
from pagetide.sources.journal import get_latest_run_folder
from tests.builders import at, make_messages, make_record, write_tables
from tests.comparing import assert_same_rows

PAGES = [
    ("a", "1", "7", None, at(5)),
    ("B", "1", "7", "One", at(6)),
    ("a", "01", "8", "Other", at(8)),
    ("a", "2", None, "Two", at(6)),
]


def make_lookup_requests(kind: str, *values: str) -> list[tuple]:
    return [(request_id, at(9), kind, value) for request_id, value in enumerate(values)]


def page_event(event_number: int, **fields) -> dict:
    performer = {
        name: fields.pop(name) for name in list(fields) if name.startswith("user_")
    }
    return {
        "event_id": str(event_number),
        "domain": "a",
        "created_at": at(9),
        "performer": performer or None,
        **fields,
    }


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts that it returns the expected rows."""

    def assert_query_result(
        query_name: str, tables: dict, expected: list[tuple], **query_params
    ) -> None:
        assert_same_rows(
            QUERIES[query_name](
                spark, write_tables(tmp_path, **tables), **query_params
            ),
            expected,
        )

    return assert_query_result


def test_bulk_pages_by_user(check):
    tables = {
        "domain_pages": PAGES,
        "lookup_requests": make_lookup_requests("user_id", "7", "7", "07"),
    }
    matched_rows = [("7", "a", "1", None, True, 2), ("7", "B", "1", "One", True, 2)]
    check(
        "bulk_pages_by_user",
        tables,
        [*matched_rows, ("07", None, None, None, False, 1)],
    )


def test_bulk_domain_page_counts(check):
    tables = {
        "domain_pages": PAGES,
        "lookup_requests": make_lookup_requests("domain", "a", "b", "a"),
    }
    check("bulk_domain_page_counts", tables, [(0, "a", 3), (1, "b", 0), (2, "a", 3)])


def test_bulk_page_lookup_selects_lowest_domain_by_code_point(check):
    tables = {
        "domain_pages": PAGES,
        "lookup_requests": make_lookup_requests("page_id", "1", " 1"),
    }
    check(
        "bulk_page_lookup", tables, [(0, "1", 2, "B", "One"), (1, " 1", 0, None, None)]
    )


def test_range_requests_are_inclusive_and_may_overlap(check):
    ranges = [
        (0, at(5), at(6)),
        (1, at(6), at(6)),
        (2, at(8), at(5)),
        (3, None, at(9)),
        (4, at(7), at(8)),
    ]
    check(
        "bulk_users_in_ranges",
        {"domain_pages": PAGES, "range_requests": ranges},
        [
            (0, "7", 2, at(5), at(6)),
            (0, None, 1, at(6), at(6)),
            (1, "7", 1, at(6), at(6)),
            (1, None, 1, at(6), at(6)),
            (4, "8", 1, at(8), at(8)),
        ],
    )


def test_as_of_counts_include_messages_at_exact_request_time(check):
    messages = make_messages(
        make_record(domain="a", page_id=3),
        make_record(domain="a", page_id=3),
        make_record(domain="a"),
        time=at(9),
    )
    just_before = at(9) - timedelta(microseconds=1)
    requests = [
        (0, just_before, "domain", "a"),
        (1, at(9), "domain", "a"),
        (2, at(9), "domain", "c"),
    ]
    tables = {
        "domain_pages": PAGES,
        "processed_topic": messages,
        "lookup_requests": requests,
    }
    check(
        "domain_counts_as_of",
        tables,
        [(0, "a", just_before, 3), (1, "a", at(9), 4), (2, "c", at(9), 0)],
    )


def test_pagination_orders_by_creation_time(check):
    expected = [
        ("7", 1, [("1", None)], 2),
        ("7", 2, [("1", "One")], 2),
        (None, 1, [("2", "Two")], 1),
    ]
    check(
        "users_in_range_paged",
        {"domain_pages": PAGES},
        expected,
        end=at(6),
        part_size=1,
    )


def test_aligned_windows_and_creator_filter(check):
    created_pages = [
        ("a", "1", at(9, "12:10"), None),
        ("a", "2", at(9, "12:40"), True),
        ("a", "3", at(9, "18:10"), False),
    ]
    tables = {
        "created_pages": created_pages,
        "for_user": [
            ("7", page_id, created_at, "Ada", page_id)
            for _, page_id, created_at, _ in created_pages
        ],
    }
    hour_bounds = "2025-03-09 12:00:00", "2025-03-09 13:00:00"
    check(
        "hourly_domain_counts",
        tables,
        [(*hour_bounds, "a", 2)],
        aligned=True,
        creators="all",
    )
    check(
        "top_users",
        tables,
        [("7", "Ada", hour_bounds[0], "2025-03-09 18:00:00", ["1", "2"], 2)],
        aligned=True,
    )


def test_response_documents_are_partitioned_by_report_and_day_and_can_be_rewritten(
    spark, check, tmp_path
):
    created_pages = [
        ('a"', "1", at(8, "23:59"), False),
        ("é", "2", at(9), True),
        ("a", "3", at(7), None),
    ]
    non_bots_json = r'{"time_start":"2025-03-08 23:00:00","time_end":"2025-03-09 00:00:00","statistics":[{"a\"":1}]}'
    bots_json = (
        '{"time_start":"2025-03-09 00:00:00","time_end":"2025-03-09 06:00:00",'
        '"statistics":[{"domain":"é","created_by_bots":1}]}'
    )
    documents = [
        ("non_bots", at(8, "23:00"), non_bots_json),
        ("bots", at(9), bots_json),
    ]
    target = str(tmp_path / "out")
    for count in (1, 3):
        check(
            "hourly_response_documents",
            {"created_pages": created_pages[:count]},
            documents[:count],
            target=target,
        )
    partitions = {
        path.parts[-3:-1]
        for path in Path(get_latest_run_folder(spark, target)).glob("*/*/*.txt")
    }
    assert partitions == {
        ("report=non_bots", "day=2025-03-08"),
        ("report=bots", "day=2025-03-09"),
    }


def test_drift_uses_null_safe_title_comparison(check):
    created_pages = [
        ("a", "1", at(5), None),
        ("B", "1", at(6), None),
        ("a", "01", at(7), None),
        ("a", "9", at(1), None),
    ]
    user_pages = [("7", "1", at(5), None, None), ("7", "1", at(6), None, None)]
    check(
        "serving_table_drift",
        {"domain_pages": PAGES, "created_pages": created_pages, "for_user": user_pages},
        [
            ("title_differs", "B", "1"),
            ("not_in_created_pages", "a", "01"),
            ("not_in_for_user", "a", "01"),
            ("not_in_created_pages", "a", "2"),
            ("not_in_domain_pages", "a", "9"),
        ],
    )


def test_ambiguous_page_ids(check):
    check("ambiguous_page_ids", {"domain_pages": PAGES}, [("1", 2, ["B", "a"], 1)])


def test_creation_history(check):
    created_pages = [
        ("a", "1", at(5), None),
        ("a", "1", at(7), True),
        ("b", "1", at(6), False),
    ]
    expected = [("a", "1", at(7), True, 1, at(5)), ("a", "1", at(5), None, 2, None)]
    check("page_creation_history", {"created_pages": created_pages}, expected)


def test_spelling_variants_map_to_most_frequent_then_lowest_spelling(check):
    pages = [
        (domain, str(n), None, None, None)
        for n, domain in enumerate(["a", "a", "A ", "b", "B", "c"])
    ]
    check(
        "domain_spelling_variants",
        {"domain_pages": pages},
        [("A ", 1, "a", 3), ("b", 1, "B", 2)],
    )


def test_replayed_event_is_attributed_to_later_connection(check):
    line_with_id = 'data: {"meta":{"id":"x"}}'
    texts = [
        line_with_id,
        "data:{}",
        "data: ",
        "data: [ ]",
        line_with_id,
        "data: 1",
        "data: 1",
    ]
    lines = [(n, n // 4, at(1 + n), text) for n, text in enumerate(texts)]
    expected = [
        (0, at(1), at(4), 4, 1, 1, 1, 1, 0),
        (1, at(5), at(7), 3, 0, 0, 0, 3, 1),
    ]
    check("feed_connection_health", {"feed_lines": lines}, expected)


def test_redeliveries_match_empty_values_across_partitions_but_not_nulls(check):
    raw_messages = [
        *make_messages(b"", None, None, b"ab", time=at(5)),
        (at(6), 1, 0, b""),
        (at(6), 1, 1, b"aB"),
    ]
    check(
        "topic_redelivery_rates",
        {
            "input_topic": raw_messages,
            "processed_topic": make_messages(b"ab", time=at(7)),
        },
        [
            ("input", 0, date(2025, 3, 5), 4, 2, 0, 0.0),
            ("input", 1, date(2025, 3, 6), 2, 2, 1, 0.5),
            ("processed", 0, date(2025, 3, 7), 1, 2, 0, 0.0),
        ],
    )


def test_percentile_ranks_are_rounded_up(check):
    lags_ms = [-1, *range(18), 3_600_000, 3_600_001]
    messages = make_messages(
        *[
            make_record(created_at=at(9) - timedelta(milliseconds=lag))
            for lag in lags_ms
        ],
        time=at(9),
    )
    check(
        "ingest_lag_by_hour",
        {"processed_topic": messages},
        [(at(9), 21, 9, 3_600_000, 3_600_001, 1, 1)],
    )


def test_hourly_window_is_first_reported_exactly_one_hour_after_it_ends(check):
    messages = make_messages(make_record(), time=at(9, "15:00")) + make_messages(
        make_record(), make_record(page_id=2), first_offset=1, time=at(10)
    )
    check(
        "hourly_report_revisions",
        {"processed_topic": messages},
        [(at(9, "13:00"), 1, 2, at(10), 0.5)],
    )


def test_bot_flag_conflicts(check):
    bot_flags = [(1, True), (1, False), (1, None), (2, True), (3, False)]
    events = [
        page_event(n, user_id=user_id, user_is_bot=is_bot)
        for n, (user_id, is_bot) in enumerate(bot_flags)
    ]
    events += [page_event(9, user_id=4, user_is_bot=False, user_groups=["bot"])] * 2
    check(
        "bot_flag_conflicts",
        {"page_events": events},
        [(1, False, 1, 1, 1), (4, True, 0, 1, 0)],
    )


def test_lookup_hit_rates(check):
    tables = {
        "domain_pages": PAGES,
        "lookup_requests": make_lookup_requests("user_id", "7", "007", "'8' ", "1"),
    }
    check("lookup_hit_rates", tables, [("user_id", date(2025, 3, 9), 4, 1, 2, 0.25)])


def test_page_creation_falls_in_six_rolling_windows(check):
    report_hours = [at(9, f"{hour}:00") for hour in range(12, 18)]
    user_pages = [
        ("9", "1", at(9, "10:00"), "Ada", None),
        ("10", "2", at(9, "10:59"), None, None),
    ]
    leaderboard = [
        (hour, *row)
        for hour in report_hours
        for row in [(1, "10", None, 1), (2, "9", "Ada", 1)]
    ]
    check("rolling_top_users", {"for_user": user_pages}, leaderboard)
    created_pages = [("a", "1", at(9, "10:00"), True), ("a", "2", at(9, "10:59"), None)]
    check(
        "rolling_bot_counts",
        {"created_pages": created_pages},
        [(hour, "a", 2, 1, 0.5) for hour in report_hours],
    )


def test_domain_day_totals_cover_four_grouping_sets(check):
    created_pages = [("a", "1", at(8, "23:59:59"), True), ("a", "1", at(9), None)]
    day_totals = [
        (date(2025, 3, 8), 1, 1, 0, 0),
        (date(2025, 3, 9), 1, 0, 0, 1),
        (None, 2, 1, 0, 1),
    ]
    check(
        "domain_day_totals",
        {"created_pages": created_pages},
        [(domain, *row) for domain in ("a", None) for row in day_totals],
    )


def test_top_users_per_domain_counts_anonymous_pages_in_total_and_uses_latest_name(
    check,
):
    user_pages = [
        ("7", "1", at(1), "Old", None),
        ("7", "2", at(2), "Zed", None),
        ("7", "3", at(2), "New", None),
    ]
    tables = {
        "domain_pages": PAGES,
        "for_user": [*user_pages, ("7", "4", at(3), None, None)],
    }
    expected = [
        ("a", 1, "7", "New", 1, 1 / 3),
        ("a", 2, "8", None, 1, 1 / 3),
        ("B", 1, "7", "New", 1, 1.0),
    ]
    check("top_users_per_domain", tables, expected)


def test_creator_overlap(check):
    check("domain_creator_overlap", {"domain_pages": PAGES}, [("B", "a", 1, 1, 2, 0.5)])


def test_creator_retention(check):
    activity = [
        ("1", at(3)),
        ("1", at(5)),
        ("1", at(5, "09:00")),
        ("2", at(3, "23:59")),
        ("3", at(5)),
    ]
    user_pages = [
        (user_id, str(n), created_at, None, None)
        for n, (user_id, created_at) in enumerate(activity)
    ]
    march_3 = date(2025, 3, 3)
    march_5 = date(2025, 3, 5)
    expected = [
        (march_3, 0, 2, 2, 1.0),
        (march_3, 2, 2, 1, 0.5),
        (march_5, 0, 1, 1, 1.0),
    ]
    check("creator_retention", {"for_user": user_pages}, expected)


def test_reverting_to_earlier_user_name_starts_new_period(check):
    user_pages = [
        ("7", str(day), at(day), name, None)
        for day, name in enumerate(["Ada", None, "Ada", "Bo", "Ada"], 1)
    ]
    expected = [
        ("7", 1, "Ada", at(1), at(4), 2),
        ("7", 2, "Bo", at(4), at(5), 1),
        ("7", 3, "Ada", at(5), None, 1),
    ]
    check("user_name_history", {"for_user": user_pages}, expected)


def test_accounts_are_linked_transitively_by_non_null_names(check):
    user_names = [
        ("9", "x"),
        ("10", "x"),
        ("10", "y"),
        ("11", "y"),
        ("x", None),
        ("13", None),
    ]
    user_pages = [
        (user_id, str(n), at(1), name, None)
        for n, (user_id, name) in enumerate(user_names)
    ]
    linked_accounts = [(user_id, "10", 3, 2) for user_id in ("9", "10", "11")]
    check(
        "linked_user_accounts",
        {"for_user": user_pages},
        [*linked_accounts, ("x", "x", 1, 0), ("13", "13", 1, 0)],
    )


def test_namespace_profile_excludes_redirects_from_content_size(check):
    events = [
        *[page_event(1, page_namespace=0, rev_len=10, user_is_bot=True)] * 2,
        page_event(2, page_namespace=0, rev_len=21, page_is_redirect=False),
        page_event(3, rev_len=99, page_is_redirect=True),
    ]
    expected = [("a", 0, None, 2, 0, 1, 31, 15.5), ("a", None, None, 1, 1, 0, 0, None)]
    check("namespace_profile", {"page_events": events}, expected)


def test_event_is_counted_once_per_distinct_user_group(check):
    events = [
        page_event(1, user_id=1, user_groups=["x", "x", None, "y"]),
        page_event(2, user_id=2, user_groups=[]),
    ]
    expected = [
        ("a", "x", 1, 1, 1 / 3),
        ("a", "y", 1, 1, 1 / 3),
        ("a", None, 2, 1, 2 / 3),
    ]
    check("user_group_activity", {"page_events": [*events, page_event(3)]}, expected)


def test_age_bands_have_exclusive_upper_bounds(check):
    ages = enumerate([-1, 0, 1, 30, 365])
    events = [
        page_event(n, user_id=1, user_registration_dt=at(9) - timedelta(days=days))
        for n, days in ages
    ]
    bands = [
        ("a", band, 1, 1)
        for band in ("unknown", "first_day", "first_month", "first_year", "older")
    ]
    check(
        "account_age_mix",
        {"page_events": [*events, page_event(9)]},
        [*bands, ("a", "anonymous", 1, 0)],
    )


def test_recreated_titles_break_latest_page_ties_by_highest_id(check):
    pages = [(30, "T", at(1), "Ada"), (9, "T", at(2), "Ada"), (10, "T", at(2), None)]
    pages += [(1, "t", at(1), None), (1, "t", at(2), None)]
    events = [
        page_event(
            n, page_id=page_id, page_title=title, created_at=created_at, user_text=name
        )
        for n, (page_id, title, created_at, name) in enumerate(pages)
    ]
    check(
        "recreated_titles",
        {"page_events": events},
        [("a", "T", 3, 1, at(1), at(2), 10)],
    )
