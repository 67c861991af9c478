"""Tests for streaming views across micro-batches, restarts, late records and retries."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pagetide.sources import versioned
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.topics import FolderTopic
from pagetide.streaming.runner import StreamRunner, await_streams
from pagetide.streaming.views.base import upsert_batch
from pagetide.streaming.views import creators
from pagetide.streaming.views.creators import (
    BURST_ALERTS,
    BurstAlerts,
    stream_burst_alerts,
    stream_first_time_creators,
    stream_top_users,
)
from pagetide.streaming.views.domains import (
    DomainSilences,
    stream_domain_silences,
    stream_domain_totals,
)
from pagetide.streaming.views.hours import (
    ClosedHours,
    stream_closed_hours,
    stream_hourly_report,
    stream_hourly_rollup,
)
from pagetide.streaming.views.replays import (
    stream_drop_recent_replays,
    stream_drop_replays,
)
from tests.builders import (
    at,
    write_stream_input,
    make_messages,
    make_record,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def run_with(spark, tmp_path):
    """Return a function that appends messages, restarts a view from its checkpoint and returns the result."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run_view(view, messages):
        write_stream_input(tmp_path / "processed_topic", messages)
        return view(session, str(tmp_path), target=str(tmp_path / "view"))

    return run_view


def test_hourly_rollup_applies_correction_once_on_batch_retry(run_with, monkeypatch):
    def crash(*_):
        raise OSError("the executor was lost")

    run_with(stream_hourly_rollup, make_messages(make_record(), make_record(page_id=2)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash)
        run_with(
            stream_hourly_rollup,
            make_messages(make_record(user_is_bot=True), first_offset=2),
        )
    rollup = run_with(
        stream_hourly_rollup,
        make_messages(make_record(user_is_bot=None), first_offset=3),
    )
    assert_same_rows(
        rollup,
        [
            (at(9, "13:00"), "a.example", False, 1),
            (at(9, "13:00"), "a.example", None, 1),
        ],
    )


def test_hour_is_published_once_when_it_closes(spark, run_with, tmp_path):
    def run_batch(*event_times: str, arrival_time: str, first_offset: int):
        records = [
            make_record(created_at=at(9, event_time)) for event_time in event_times
        ]
        return run_with(
            stream_closed_hours,
            make_messages(
                *records, time=at(9, arrival_time), first_offset=first_offset
            ),
        )

    hour_10_row = (at(9, "10:00"), "a.example", 3)
    hour_11_row = (at(9, "11:00"), "a.example", 1)
    assert_same_rows(
        run_batch(
            "10:00",
            "10:00",
            "10:30",
            "11:50",
            "23:00",
            arrival_time="11:50",
            first_offset=0,
        ),
        [],
    )
    assert_same_rows(
        run_batch("10:59", "10:30", "12:01", arrival_time="12:01", first_offset=10),
        [hour_10_row],
    )
    assert_same_rows(
        run_batch("10:45", "13:01", arrival_time="13:01", first_offset=20),
        [hour_10_row, hour_11_row],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "view" / "future_records"))
    assert_same_rows(
        quarantined_df.select("msg_offset", "created_at"), [(4, at(9, "23:00"))]
    )


def test_out_of_order_backlog_closes_hours_incrementally_and_evicts_state(
    spark, tmp_path
):
    for position, day in enumerate([3, 4, 7, 5, 6]):
        records = [
            make_record(created_at=at(day, event_time))
            for event_time in ("08:10", "08:20", "11:50")
        ]
        folder = write_stream_input(
            tmp_path / "topic",
            make_messages(*records, first_offset=3 * day, time=at(day, "12:00")),
        )
        os.utime(
            max(Path(folder).iterdir(), key=os.path.getmtime), (position, position)
        )
    topic = FolderTopic(folder, {"maxFilesPerTrigger": "1"})
    view = ClosedHours(spark, str(tmp_path))
    await_streams(
        view.follow(
            StreamRunner(spark, str(tmp_path / "progress")), topic.stream(spark), topic
        )
    )

    hourly_counts = [("08:00", 2), ("11:00", 1)]
    expected = [
        (at(day, hour), "a.example", page_count)
        for day in range(3, 8)
        for hour, page_count in hourly_counts
    ]
    assert_same_rows(view.read(), expected[:-1])
    assert len({Path(path).parents[1] for path in view.read().inputFiles()}) == 4
    assert_same_rows(view.open_hours.read().select("created_at"), [(at(7, "11:50"),)])


def test_deduplication_keeps_new_record_behind_watermark(run_with):
    run_with(stream_drop_recent_replays, make_messages(make_record(), time=at(9)))
    deduplicated_df = run_with(
        stream_drop_recent_replays,
        make_messages(*[make_record(page_id=2)] * 2, first_offset=1, time=at(4)),
    )
    assert_same_rows(deduplicated_df.select("page_id"), [("1",), ("2",)])


def test_deduplication_drops_recent_replays_and_expires_old_state(run_with):
    run_with(
        stream_drop_recent_replays,
        make_messages(make_record(), make_record(), time=at(10)),
    )
    deduplicated_df = run_with(
        stream_drop_recent_replays,
        make_messages(make_record(), first_offset=2, time=at(12)),
    )
    assert_same_rows(deduplicated_df.select("page_id"), [("1",)])
    run_with(
        stream_drop_recent_replays,
        make_messages(make_record(page_id=2), first_offset=3, time=at(20)),
    )
    deduplicated_df = run_with(
        stream_drop_recent_replays,
        make_messages(
            make_record(), make_record(page_id=2), first_offset=4, time=at(20)
        ),
    )
    assert_same_rows(deduplicated_df.select("page_id"), [("1",), ("2",), ("1",)])


def test_late_record_splits_or_closes_inactivity_gap(run_with):
    inactive_domain_record = make_record(domain="b.example", created_at=at(9, "10:00"))
    initial_messages = make_messages(
        make_record(created_at=at(9, "10:00")),
        make_record(created_at=at(9, "13:00")),
        inactive_domain_record,
    )
    assert_same_rows(
        run_with(stream_domain_silences, initial_messages),
        [
            ("a.example", at(9, "10:00"), at(9, "13:00")),
            ("b.example", at(9, "10:00"), None),
        ],
    )
    late_messages = make_messages(
        make_record(created_at=at(9, "11:00")),
        inactive_domain_record | {"created_at": at(9, "12:00")},
        first_offset=3,
    )
    assert_same_rows(
        run_with(stream_domain_silences, late_messages),
        [
            ("a.example", at(9, "11:00"), at(9, "13:00")),
            ("b.example", at(9, "10:00"), at(9, "12:00")),
        ],
    )


def test_batch_writes_only_changed_inactivity_gaps(spark, run_with, tmp_path):
    run_with(
        stream_domain_silences,
        make_messages(*[make_record(created_at=at(day)) for day in range(1, 10)]),
    )
    gaps = run_with(
        stream_domain_silences,
        make_messages(make_record(created_at=at(9, "00:05")), first_offset=9),
    )
    assert_same_rows(gaps, [("a.example", at(day), at(day + 1)) for day in range(1, 9)])
    assert (
        DomainSilences(spark, str(tmp_path / "view"))
        .gaps.files.read()
        .filter("batch_id = 1")
        .count()
        == 1
    )


def test_upsert_keeps_highest_batch_id_regardless_of_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), BURST_ALERTS)
    for batch_id in (8, 7):
        upsert_batch(
            table,
            spark.createDataFrame([("Ada", at(9), batch_id)], BURST_ALERTS.columns),
            batch_id,
        )
    assert_same_rows(table.read(), [("Ada", at(9), 8)])


def test_exactly_five_pages_in_five_minutes_trigger_burst_alert(run_with):
    def make_user_records(user_name: str, last_time: str, **overrides) -> list[dict]:
        event_times = enumerate(["10:00", "10:01", "10:02", "10:03", last_time])
        return [
            make_record(
                user_text=user_name,
                page_id=n,
                created_at=at(9, event_time),
                **overrides,
            )
            for n, event_time in event_times
        ]

    records = [
        *make_user_records("Ada", "10:04:59.999"),
        *make_user_records("Bo", "10:05") * 2,
        *make_user_records("Bot", "10:04", user_is_bot=True),
    ]
    assert_same_rows(
        run_with(stream_burst_alerts, make_messages(*records)),
        [("Ada", at(9, "10:00"), 5)],
    )


def test_burst_alerts_do_not_shuffle_and_store_each_page_per_window(spark, tmp_path):
    records = [
        make_record(user_text=f"User {i}", created_at=at(9, f"10:{i:02d}"))
        for i in range(60)
    ]
    topic = FolderTopic(write_stream_input(tmp_path / "topic", make_messages(*records)))
    view = BurstAlerts(spark, str(tmp_path))
    (query,) = view.follow(
        StreamRunner(spark, str(tmp_path / "progress")), topic.stream(spark), topic
    )
    await_streams([query])
    # Each shuffle feeds one stateful operator and its keys are unique here, so state updates equal shuffled rows.
    rows_per_shuffle = [
        state.numRowsUpdated for state in query.lastProgress.stateOperators
    ]
    assert len(records) <= sum(rows_per_shuffle) < 4 * len(records)


def test_recreated_page_counts_once_per_window_on_batch_retry(
    run_with, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("the executor was lost")

    # Synthetic records: a few pages at many timestamps, with nulls, empty strings,
    # and (page_id, domain) pairs that collide when concatenated.
    rng = random.Random(5)
    page_keys = [
        ("1", "2a"),
        ("12", "a"),
        ("", "12a"),
        ("12a", ""),
        ("1", ":a"),
        ("1:", "a"),
        (None, "a"),
        ("1", None),
    ]
    timestamps = [
        at(1).replace(year=year, month=1) + timedelta(minutes=n)
        for year in (1970, 2025)
        for n in range(-9, 9)
    ]
    records = [
        make_record(
            page_id=page_id,
            domain=domain,
            user_text=rng.choice(["Ada", "", None]),
            created_at=rng.choice(timestamps),
        )
        for page_id, domain in page_keys * 30
    ]
    messages = make_messages(
        *records,
        *records[:50],
        make_record(created_at=None),
        make_record(user_is_bot=None),
        None,
    )
    run_with(stream_burst_alerts, messages[0::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "compact_if_fragmented", crash)
        run_with(stream_burst_alerts, messages[1::3])
    run_with(stream_burst_alerts, messages[2::3])
    alerts = run_with(stream_burst_alerts, [])
    assert not alerts.isEmpty()
    assert_matches_sql(
        alerts,
        "stream_burst_alerts",
        write_tables(tmp_path / "whole", processed_topic=messages),
    )


def test_first_time_creator_is_listed_with_earliest_page(run_with, tmp_path):
    write_tables(tmp_path, for_user=[("5", "0", at(1), None, None)])
    later_record = make_record(user_id=6, created_at=at(9))
    tied_records = [
        make_record(user_id=6, page_id=n, created_at=at(8)) for n in (9, 10)
    ]
    new_creators = run_with(
        stream_first_time_creators,
        make_messages(
            make_record(), make_record(user_id=None), later_record, *tied_records
        ),
    )
    assert_same_rows(new_creators, [("6", at(8), "a.example", "10")])


def test_hourly_report_counts_each_creation_once_regardless_of_bot_flag(run_with):
    out_of_range_records = [
        make_record(created_at=at(9, event_time))
        for event_time in ("11:59:59.999", "18:00")
    ]
    messages = make_messages(
        make_record(),
        make_record(user_is_bot=True),
        make_record(page_id=2, user_is_bot=None),
        *out_of_range_records,
    )
    assert_same_rows(
        run_with(stream_hourly_report, messages),
        [("13:00", "14:00", [("a.example", 2)])],
    )


def test_leaderboard_window_advances_with_latest_message_even_if_invalid(run_with):
    records = [
        make_record(created_at=at(9, "07:00")),
        make_record(user_id=6, user_text="Bo", created_at=at(9, "13:30")),
    ]
    leaderboard = run_with(
        stream_top_users, make_messages(*records, time=at(9, "14:10"))
    )
    assert_same_rows(leaderboard, [(1, "5", "Ada", 1, at(9, "07:00"), at(9, "13:00"))])
    leaderboard = run_with(
        stream_top_users, make_messages(b"", first_offset=2, time=at(9, "15:00"))
    )
    assert_same_rows(leaderboard, [(1, "6", "Bo", 1, at(9, "08:00"), at(9, "14:00"))])


def test_late_records_update_leaderboard_once_without_full_recompute(
    run_with, monkeypatch
):
    def update_leaderboard(first_offset: int, *record_overrides: dict):
        records = [
            make_record(created_at=at(9, "08:00"), **overrides)
            for overrides in record_overrides
        ]
        leaderboard = run_with(
            stream_top_users,
            make_messages(*records, first_offset=first_offset, time=at(9, "14:10")),
        )
        return leaderboard.drop("window_start", "window_end")

    def crash(*_):
        raise OSError("the executor was lost")

    update_leaderboard(0, {"page_id": 1}, {"page_id": 2})
    monkeypatch.setattr(versioned, "MANY_VERSIONS", 2)
    monkeypatch.setattr(creators, "pages_per_named_user", crash)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(creators, "board_order", crash)
        update_leaderboard(
            2, {"page_id": 1}, {"page_id": 2, "user_text": None}, {"page_id": 3}
        )
    assert_same_rows(
        update_leaderboard(5, {"user_id": None}),
        [(1, "5", "Ada", 2), (2, "5", None, 1)],
    )
    assert_same_rows(update_leaderboard(6, {"page_id": 2}), [(1, "5", "Ada", 3)])
