"""End-to-end CLI tests, from ingesting a feed capture to querying the results."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from pagetide.catalog import QUERIES
from pagetide.cli import build_parser, main
from pagetide.maintenance.indexes import PageIndex
from tests.builders import (
    as_json,
    at,
    write_stream_input,
    make_event,
    make_messages,
    make_record,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command with the given arguments and options and returns its stdout lines."""

    def run_command(*args: object, **options: object) -> list[str]:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*map(str, args), *flags], spark)
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def capture(tmp_path):
    """Write a synthetic feed capture with a page, its correction, a second page and a truncated line."""
    payloads = [
        as_json(make_event()),
        as_json(make_event(page_title="Corrected")),
        as_json(make_event(page_id=2)),
        '{"cut',
    ]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "feed-1.txt").write_text(
        "".join(f"event: message\ndata: {text}\n\n" for text in payloads)
    )
    return tmp_path / "feed"


def parse_titles(lines: list[str]) -> dict[int, str]:
    return {page["page_id"]: page["page_name"] for page in map(json.loads, lines)}


def test_ingest_stages_run_as_separate_commands(run, capture, tmp_path):
    raw_dir, flat_dir, data_dir, checkpoint_dir = (
        tmp_path / name for name in ("raw", "flat", "data", "progress")
    )
    run(
        "publish-feed",
        format="text",
        source=capture,
        target=raw_dir,
        quarantine=tmp_path / "bad",
        progress=checkpoint_dir,
    )
    run(
        "flatten-events",
        source=raw_dir,
        target=flat_dir,
        progress=checkpoint_dir,
        source_option="maxFilesPerTrigger=1",
    )
    run(
        "serve-tables",
        source=flat_dir,
        target=data_dir,
        progress=checkpoint_dir,
        monitor=tmp_path / "checks",
    )

    assert parse_titles(run("query", "pages_by_user", data=data_dir, user_id=5)) == {
        1: "Corrected",
        2: "Title",
    }
    (status,) = map(json.loads, run("progress-report", monitor=tmp_path / "checks"))
    assert (status["messages_read"], status["is_stalled"]) == (3, False)


def test_ingest_resumes_after_maintenance(run, capture, tmp_path):
    data_dir = tmp_path / "data"

    def run_ingest() -> None:
        run(
            "ingest",
            format="text",
            source=capture,
            target=data_dir,
            progress=tmp_path / "progress",
        )

    run_ingest()
    run("compact-tables", target=data_dir)
    assert (
        len(run("unused-folders", data_dir / "domain_pages", data_dir / "for_user"))
        == 2
    )
    with pytest.raises(ValueError, match="ordered by offset"):
        run("rebuild-tables", source=data_dir / "input_topic", target=data_dir)
    with pytest.raises(ValueError, match="ordered by offset"):
        run(
            "repair-day",
            "for_user",
            "2025-03-09",
            source=data_dir / "processed_topic",
            target=data_dir,
        )
    run(
        "rebuild-tables",
        "--by-offset",
        source=data_dir / "input_topic",
        target=data_dir,
    )
    run(
        "repair-day",
        "for_user",
        "2025-03-09",
        "--by-offset",
        source=data_dir / "processed_topic",
        target=data_dir,
    )

    (capture / "feed-2.txt").write_text(
        f"data: {as_json(make_event(page_id=2, page_title='Later'))}\n"
    )
    run_ingest()
    assert parse_titles(run("query", "pages_by_user", data=data_dir, user_id=5)) == {
        1: "Corrected",
        2: "Later",
    }
    request_options = {
        "request_time": "2025-03-09T16:00+01:00",
        "clock_offset_hours": 2,
    }
    (top_user,) = map(
        json.loads, run("query", "top_users", data=data_dir, **request_options)
    )
    assert (top_user["pages"], top_user["end_time"]) == (
        ["Corrected", "Later"],
        "2025-03-09 16:00:00",
    )


def test_live_view_starts_from_loaded_baseline_table(run, tmp_path):
    data_dir = tmp_path / "data"
    topic_dir = write_stream_input(
        tmp_path / "topic", make_messages(make_record(), make_record(page_id=2))
    )
    export_dir = write_tables(
        tmp_path / "export", domain_pages=[("a.example", "1", None, None, at(1))]
    )
    run(
        "load-table",
        "domain_pages",
        source=f"{export_dir}/domain_pages.parquet",
        target=data_dir,
    )
    view_options = {
        "source": topic_dir,
        "target": tmp_path / "views",
        "progress": tmp_path / "progress",
    }
    with pytest.raises(ValueError, match="baseline"):
        run("live-view", "domain_totals", **view_options)
    run("live-view", "domain_totals", **view_options, baseline=data_dir)
    assert list(
        map(json.loads, run("read-view", "domain_totals", data=tmp_path / "views"))
    ) == [
        {"domain": "a.example", "stored_pages": 1, "new_pages": 1, "number_of_pages": 2}
    ]


def test_validated_events_are_archived_and_queryable(spark, run, tmp_path):
    valid_event = make_event()
    valid_event["meta"]["id"] = "event-1"
    raw_dir = write_stream_input(
        tmp_path / "raw", make_messages(valid_event, valid_event, "oops")
    )
    clean_dir = tmp_path / "clean"
    data_dir = tmp_path / "data"
    checkpoint_dir = tmp_path / "progress"
    run(
        "screen-events",
        source=raw_dir,
        target=clean_dir,
        quarantine=tmp_path / "faulty",
        progress=checkpoint_dir,
    )
    run(
        "archive-events",
        source=clean_dir,
        target=data_dir / "event_archive",
        quarantine=tmp_path / "junk",
        progress=checkpoint_dir,
    )
    assert (
        run("query", "account_age_mix", data=data_dir, output=tmp_path / "result") == []
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), [("a.example", "unknown", 1, 1)]
    )


def test_every_query_has_help_and_request_time_accepts_now(capsys):
    parser = build_parser()
    for name in QUERIES:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(["query", name, "--help"])
        assert "--data" in capsys.readouterr().out
    args = parser.parse_args(
        ["query", "top_users", "--data=anywhere", "--request-time=now"]
    )
    assert datetime.now(UTC) - args.request_time < timedelta(minutes=1)


def test_request_time_defaults_to_now_and_lookup_key_is_required():
    parser = build_parser()
    for command in (["query", "top_users"], ["publish-reports"]):
        args = parser.parse_args([*command, "--data=anywhere", "--aligned=true"])
        assert datetime.now(UTC) - args.request_time < timedelta(minutes=1)
        assert (args.clock_offset_hours, args.aligned) == (0, True)
    with pytest.raises(SystemExit, match="2"):
        parser.parse_args(["query", "pages_by_user", "--data=anywhere"])


def test_serving_store_supports_index_lookups_and_reports(spark, run, tmp_path):
    topic_dir = write_stream_input(
        tmp_path / "topic", make_messages(make_record(), make_record(page_id=2))
    )
    data_dir = tmp_path / "data"
    run(
        "serve-store", source=topic_dir, target=data_dir, progress=tmp_path / "progress"
    )
    run("compact-indexes", target=data_dir)
    assert_same_rows(
        PageIndex(spark, str(data_dir), "user_id").lookup("5"),
        [("a.example", "1"), ("a.example", "2")],
    )
    request_options = {
        "request_time": "2025-03-09T15:10",
        "aligned": "true",
        "creators": "bots",
    }
    entries = map(
        json.loads,
        run(
            "publish-reports",
            data=data_dir,
            target=tmp_path / "reports",
            **request_options,
        ),
    )
    assert [entry["report"] for entry in entries] == ["top_users"]
