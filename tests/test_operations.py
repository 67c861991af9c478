"""Tests for store operations: retention, repairs, dead-letter replay, crash recovery and report publishing."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pagetide import defaults
from pagetide.maintenance.dead_letters import replay_dead_letters
from pagetide.maintenance.indexes import PageIndex
from pagetide.maintenance.repairs import repair_serving_tables
from pagetide.maintenance.retention import RetentionManager
from pagetide.maintenance.store import ServingStore
from pagetide.plans.audits.tables import serving_table_drift
from pagetide.plans.serving.report_set import publish_report_set, request_folder
from pagetide.sources.journal import get_latest_run_folder
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.serving import CREATED_PAGES, ServingTables
from pagetide.sources.topics import FolderTopic
from pagetide.sources.versioned import VersionedTable
from pagetide.streaming.raw_events import DEAD_LETTER_SCHEMA
from pagetide.streaming.runner import StreamRunner, await_streams
from tests.builders import (
    at,
    write_stream_input,
    make_event,
    make_messages,
    make_record,
    make_records_df,
    write_tables,
)
from tests.comparing import assert_same_rows


def test_expiry_recovers_from_crash_and_later_cutoff_accumulates_counts(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("the job was killed")

    def assert_retained_rows(*expected: tuple) -> None:
        retained_df = retention.read().select(
            "created_at", "is_folded", "number_of_pages"
        )
        assert_same_rows(
            retained_df, [(at(5, event_time), *rest) for event_time, *rest in expected]
        )

    retention = RetentionManager(KeyedTable(spark, str(tmp_path), CREATED_PAGES))
    retention.table.upsert(
        make_records_df(
            spark,
            *[make_record(created_at=at(5, t)) for t in ("10:10", "10:30", "11:00")],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(retention.table, "pinned", crash)
        retention.expire(at(5, "10:30"))
    for _ in range(2):
        assert_retained_rows(
            ("10:00", True, 1), ("10:30", False, 1), ("11:00", False, 1)
        )
        retention.expire(at(5, "10:30"))
    retention.expire(at(5, "11:00"))
    assert_retained_rows(("10:00", True, 2), ("11:00", False, 1))
    assert retention.table.files.read().count() == 1


def test_repair_fixes_drift_and_is_idempotent(spark, awkward_dir, tmp_path):
    assert not repair_serving_tables(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert (
        serving_table_drift(spark, str(tmp_path))
        .filter("issue != 'title_differs'")
        .isEmpty()
    )
    assert repair_serving_tables(spark, str(tmp_path)).isEmpty()


def test_replayed_dead_letters_keep_original_write_order(spark, tmp_path):
    messages = make_messages(
        make_event(user_is_bot="true"),
        make_event(page_id="2", page_title="Old"),
        make_event(page_id=2, page_title="New"),
        make_event(page_id="03"),
        make_event(page_id="4", created_at=None),
    )
    data_dir = write_tables(tmp_path, input_topic=messages)
    target = str(tmp_path / "store")
    for _ in range(2):
        recovered_df = replay_dead_letters(spark, data_dir, target)
        assert_same_rows(
            recovered_df.select("msg_offset", "page_id", "is_current"),
            [(0, "1", True), (1, "2", False)],
        )
    tables = ServingTables(spark, target)
    assert_same_rows(
        tables["created_pages"].read().select("page_id", "user_is_bot"),
        [("1", True), ("2", False)],
    )
    assert_same_rows(
        tables["domain_pages"].read().select("page_id", "page_title"),
        [("1", "Title"), ("2", "New")],
    )
    dead_letters = VersionedTable(spark, f"{target}/dead_letters", DEAD_LETTER_SCHEMA)
    assert_same_rows(
        dead_letters.read(), [(*message, "wrong_type") for message in messages[3:]]
    )


def test_store_stays_consistent_after_compaction_and_crash(
    spark, tmp_path, monkeypatch
):
    def run_batch(*records: dict, first_offset: int) -> None:
        topic = FolderTopic(
            write_stream_input(
                tmp_path / "topic", make_messages(*records, first_offset=first_offset)
            )
        )
        await_streams(
            store.follow(
                StreamRunner(spark, str(tmp_path / "progress")), topic.stream(spark)
            )
        )

    store = ServingStore(spark, str(tmp_path))
    run_batch(make_record(), first_offset=0)
    store.compact()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(PageIndex, "update")
        run_batch(
            make_record(user_id=6, user_is_bot=True),
            make_record(page_id=2),
            first_offset=1,
        )
    run_batch(first_offset=3)
    assert_same_rows(
        store.indexes["user_id"].read().select("index_value", "page_id"),
        [("6", "1"), ("5", "2")],
    )
    assert_same_rows(
        store.indexes["page_id"].read().select("index_value"), [("1",), ("2",)]
    )
    assert_same_rows(
        store.summary.read().select("user_is_bot", "number_of_pages"),
        [(True, 1), (False, 1)],
    )


def test_republishing_replaces_only_documents_for_same_request(spark, tmp_path):
    def publish(domain: str, aligned: bool | None) -> None:
        data_dir = write_tables(
            tmp_path, created_pages=[(domain, "1", at(9, "12:40"), False)], for_user=[]
        )
        publish_report_set(spark, data_dir, aligned=aligned, target=target)

    def read_documents(aligned: bool) -> dict:
        run_folder = Path(
            get_latest_run_folder(spark, request_folder(target, defaults.NOW, aligned))
        )
        return {
            path.parent.name: json.loads(path.read_text())
            for path in run_folder.glob("*/*.txt")
        }

    target = str(tmp_path / "reports")
    publish("a.example", aligned=None)
    publish("b.example", aligned=True)
    assert read_documents(aligned=False) == {
        "report=domains": [
            {
                "time_start": "12:00",
                "time_end": "13:00",
                "statistics": [{"a.example": 1}],
            }
        ],
        "report=bots": {"time_start": "12:32", "time_end": "18:32", "statistics": []},
        "report=top_users": [],
    }
    assert read_documents(aligned=True)["report=domains"][0]["statistics"] == [
        {"b.example": 1}
    ]
