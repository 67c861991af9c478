"""Test reports and lookups on hand-written rows, using parameters that differ from the example request."""

import json
from datetime import timedelta

import pytest

from pagetide.plans.activity import content, creators, domains
from pagetide.plans.audits.feed import feed_missed_offsets
from pagetide.plans.audits.schema_drift import event_schema_drift
from pagetide.plans.serving import hourly, lookups, users
from tests.builders import as_json, at, make_messages, write_tables
from tests.comparing import assert_same_rows, collect_rows

REQUEST = {"request_time": at(2, "06:15"), "clock_offset_hours": 0}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write test tables around the report window of ``REQUEST``, which runs from 23:15 to 05:15."""
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        created_pages=[
            ("b", "1", at(1, "23:14:59.999"), False),
            ("b", "1", at(1, "23:15"), False),
            ("a", "2", at(1, "23:59"), False),
            ("a", "3", at(2, "01:00"), None),
            ("a", "4", at(2, "01:30"), True),
            ("a", "5", at(2, "05:14"), True),
            ("a", "6", at(2, "05:15"), True),
        ],
        for_user=[
            ("9", "2", at(2, "01:00"), "Bo", "second"),
            ("9", "10", at(2, "01:00"), "Bo", None),
            ("9", "3", at(2, "02:00"), "Bo renamed", "other"),
            ("10", "4", at(2, "03:00"), "Cy", "named"),
            ("10", "5", at(2, "03:00"), None, "nameless"),
        ],
        domain_pages=[
            ("b", "7", "9", "in b", at(1)),
            ("a", "7", "9", None, at(2)),
            ("a", "x7", "9", "no number", None),
            ("A ", "07", None, "anonymous", at(1, "12:00")),
        ],
    )


def parse_documents(response_df) -> list[dict]:
    return [json.loads(text) for _, text in collect_rows(response_df)]


def test_domain_response_counts_non_bot_pages_per_hour(spark, data_dir):
    assert parse_documents(
        hourly.hourly_domain_response(spark, data_dir, **REQUEST)
    ) == [
        {
            "time_start": "2025-03-01 23:00:00",
            "time_end": "2025-03-02 00:00:00",
            "statistics": [{"a": 1}, {"b": 1}],
        }
    ]


def test_bot_response_sorts_ascending_and_labels_hours_as_six_hour_ranges(
    spark, data_dir
):
    statistics = [{"domain": "a", "created_by_bots": 1}]
    assert parse_documents(
        hourly.hourly_bot_response(
            spark, data_dir, at(2, "03:15"), clock_offset_hours=3
        )
    ) == [
        {
            "time_start": "2025-03-02 01:00:00",
            "time_end": "2025-03-02 07:00:00",
            "statistics": statistics,
        },
        {
            "time_start": "2025-03-02 05:00:00",
            "time_end": "2025-03-02 11:00:00",
            "statistics": statistics,
        },
    ]


def test_whole_hour_reports(spark, data_dir):
    assert_same_rows(
        hourly.whole_hour_domain_counts(spark, data_dir, now=at(2, "06:15")),
        [("23:00", "00:00", [("a", 1), ("b", 2)]), ("01:00", "02:00", [("a", 2)])],
    )
    assert_same_rows(
        hourly.whole_window_bot_counts(spark, data_dir, now=at(2, "06:15")),
        [("23:00", "05:00", "a", 1)],
    )
    assert (
        parse_documents(hourly.whole_window_bot_response(spark, data_dir, now=at(20)))
        == []
    )


def test_top_users_breaks_ties_lexicographically_with_null_names_first(spark, data_dir):
    bounds = ("2025-03-01 23:15:00", "2025-03-02 05:15:00")
    assert_same_rows(
        users.top_users(spark, data_dir, **REQUEST, size=2),
        [
            ("9", "Bo", *bounds, [None, "second"], 2),
            ("10", None, *bounds, ["nameless"], 1),
        ],
    )
    assert_same_rows(
        users.top_users_paged(spark, data_dir, **REQUEST, size=1, part_size=1),
        [("9", "Bo", *bounds, 1, [None], 2), ("9", "Bo", *bounds, 2, ["second"], 2)],
    )


def test_range_bounds_are_inclusive(spark, data_dir):
    assert_same_rows(
        users.users_in_range(spark, data_dir, at(1), at(2)),
        [("9", [("7", "in b"), ("7", None)], 2), (None, [("07", "anonymous")], 1)],
    )
    assert_same_rows(
        users.named_users_in_range(spark, data_dir, at(2, "01:00"), at(2, "02:00")),
        [("9", "Bo", 2), ("9", "Bo renamed", 1)],
    )


def test_lookups(spark, data_dir):
    assert_same_rows(lookups.list_domains(spark, data_dir), [("a",), ("b",), ("A ",)])
    assert_same_rows(
        lookups.pages_by_user(spark, data_dir, "9"),
        [(7, "in b"), (7, None), (None, "no number")],
    )
    assert_same_rows(lookups.domain_page_count(spark, data_dir, "a"), [("a", 2)])
    assert_same_rows(lookups.page_by_id(spark, data_dir, "7"), [("7", None)])


@pytest.mark.parametrize("value", ["' OR ''='", "domain", "%", " 7", "009"])
def test_lookup_parameters_are_treated_as_literals(spark, data_dir, value):
    assert_same_rows(lookups.pages_by_user(spark, data_dir, value), [])
    assert_same_rows(lookups.page_by_id(spark, data_dir, value), [])
    assert_same_rows(lookups.domain_page_count(spark, data_dir, value), [(value, 0)])


def test_gap_equal_to_timeout_starts_new_session(spark, tmp_path):
    times = [
        at(1, "23:55"),
        at(2, "00:04:59.999"),
        at(2, "00:04:59.999"),
        at(2, "00:14:59.999"),
    ]
    input_dir = write_tables(
        tmp_path,
        for_user=[("9", str(n), time, None, None) for n, time in enumerate(times)],
    )
    assert_same_rows(
        creators.creation_sessions(spark, input_dir, gap_minutes=10),
        [("9", 1, times[0], times[2], 3), ("9", 2, times[3], times[3], 1)],
    )


def test_spike_baseline_covers_exactly_the_previous_24_hours(spark, tmp_path):
    counts = {
        ("a", at(1)): 60,
        ("a", at(2)): 10,
        ("b", at(1)): 61,
        ("b", at(2)): 10,
        ("b", at(2, "01:00")): 10,
    }
    pages = [
        (domain, str(n), hour + timedelta(seconds=n), n == 0)
        for (domain, hour), page_count in counts.items()
        for n in range(page_count)
    ]
    assert_same_rows(
        domains.hourly_domain_spikes(
            spark, write_tables(tmp_path, created_pages=pages)
        ),
        [("a", at(2), 10, 60, 1), ("b", at(2, "01:00"), 10, 10, 1)],
    )


def test_redirects_are_classified_as_resolved_dead_end_or_loop(spark, tmp_path):
    comments = {
        "Start": "to [[The middle]]",
        "The_middle": "[[End]]",
        "Lost": "[[Mute]]",
        "Mute": None,
        "Me": "[[Me]]",
    }
    events = [
        {
            "event_id": title,
            "domain": "a",
            "page_title": title,
            "page_is_redirect": True,
            "rev_comment": comment,
        }
        for title, comment in comments.items()
    ]
    events.append(
        {
            "event_id": "End",
            "domain": "a",
            "page_title": "End",
            "rev_comment": "[[Start]]",
        }
    )
    assert_same_rows(
        content.redirect_final_targets(
            spark, write_tables(tmp_path, page_events=events)
        ).drop("domain"),
        [
            ("Start", "resolved", "End", 2),
            ("The_middle", "resolved", "End", 1),
            ("Lost", "dead_end", None, None),
            ("Mute", "dead_end", None, None),
            ("Me", "loop", None, None),
        ],
    )


def test_missed_offsets_support_64_bit_values(spark, tmp_path):
    offsets = [1, 2**63 - 1, 2, 1, 2**63 - 2]
    payloads = [
        as_json({"meta": {"topic": "east", "partition": 0, "offset": offset}})
        for offset in offsets
    ]
    input_dir = write_tables(
        tmp_path,
        feed_lines=[(n, n, at(1), f"data: {text}") for n, text in enumerate(payloads)],
    )
    assert_same_rows(
        feed_missed_offsets(spark, input_dir), [("east", 0, 3, 2**63 - 3, 2**63 - 5)]
    )


def test_schema_drift_handles_arbitrary_field_names(spark, tmp_path):
    field_names = [
        "",
        "a`b",
        "x: STRING, y",
        "OBJECT<",
        ">",
        "é",
        "1",
        "new\nline",
        "STRING",
    ]
    payloads = [
        dict.fromkeys(field_names, 1.5),
        {"meta": {"dt": None}, "meta.dt": None, "tags": [{"hidden": {"too": 1}}]},
        '{"page_id": "first", "page_id": 1e400}',
        '[{"in_array": 1}]',
    ]
    drift_df = event_schema_drift(
        spark, write_tables(tmp_path, input_topic=make_messages(*payloads))
    )
    assert_same_rows(
        drift_df.drop("first_seen", "last_seen"),
        [
            *[(name, "number", False, 1) for name in field_names],
            ("meta", "object", True, 1),
            ("meta.dt", "null", True, 1),
            ("tags", "array", False, 1),
            ("page_id", "number", True, 1),
        ],
    )
