"""Test that incremental store maintenance shuffles only the affected rows and avoids redundant scans."""

from collections.abc import Iterator
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from pagetide.maintenance import indexes
from pagetide.maintenance.store import ServingStore, keep_serving_store_current
from pagetide.session import cached, default_settings
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.serving import CREATED_PAGES
from pagetide.sources.versioned import VersionedTable
from tests.builders import (
    LARGE_DATA_SETTINGS,
    at,
    make_messages,
    make_record,
    make_records_df,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    count_scanned_rows,
    count_shuffled_rows,
)

STORED_ROW_COUNT = 2000
SMALL_ROW_COUNT = STORED_ROW_COUNT // 20


@pytest.fixture
def store(spark, tmp_path) -> Iterator[ServingStore]:
    """Yield a store with many existing pages, one update and one insert, with logs treated as too large to broadcast."""
    page_ids = [str(n) for n in range(STORED_ROW_COUNT)]
    created_at = at(9, "13:00")
    export_dir = write_tables(
        tmp_path / "export",
        created_pages=[
            ("a.example", page_id, created_at, False) for page_id in page_ids
        ],
        for_user=[("5", page_id, created_at, "Ada", "Stored") for page_id in page_ids],
        domain_pages=[
            ("a.example", page_id, "5", "Stored", created_at) for page_id in page_ids
        ],
    )
    store = ServingStore(spark, str(tmp_path / "store"))
    store.take_over(export_dir)
    store.tables.upsert(
        make_records_df(
            spark,
            make_record(user_id=6, user_is_bot=True),
            make_record(page_id=STORED_ROW_COUNT),
        )
    )
    with default_settings(spark, LARGE_DATA_SETTINGS):
        yield store


@pytest.fixture
def shuffled(store, monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each subsequent write to the store."""
    counts, original_write = [], VersionedTable._write

    def counting_write(table, df, *args):
        df.collect()
        counts.append(count_shuffled_rows(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(VersionedTable, "_write", counting_write)
    # Disable caching, which would hide the shuffles that populate the cache.
    monkeypatch.setattr(indexes, "cached", nullcontext)
    return counts


def test_compaction_does_not_shuffle_untouched_rows(store, shuffled):
    store.tables.compact()
    assert 0 < sum(shuffled) < SMALL_ROW_COUNT
    title_counts_df = store.tables["domain_pages"].read().groupBy("page_title").count()
    assert_same_rows(title_counts_df, [("Stored", STORED_ROW_COUNT - 1), ("Title", 2)])


def test_index_sync_does_not_shuffle_untouched_rows(store, shuffled):
    pages = store.tables["domain_pages"]
    # Disable adaptive execution so that rewritten buckets are not coalesced into fewer files.
    with default_settings(store.spark, {"spark.sql.adaptive.enabled": "false"}):
        for index in store.indexes.values():
            index.follow(pages)
    assert 0 < sum(shuffled) < SMALL_ROW_COUNT
    for column, index in store.indexes.items():
        expected_df = pages.read().select(
            F.col(column).alias("index_value"), "domain", "page_id"
        )
        assert_same_rows(index.read().drop("bucket"), expected_df)


def test_store_row_counts_do_not_shuffle_untouched_rows(store):
    counts_df = store.census()
    counts = {
        (measure, subject): page_count
        for measure, subject, page_count in counts_df.collect()
    }
    assert 0 < count_shuffled_rows(counts_df) < SMALL_ROW_COUNT
    assert (
        counts["domain_pages", "a.example"]
        == counts["for_user", "5"]
        == STORED_ROW_COUNT + 1
    )
    assert counts["for_user", "6"] == 1


def test_both_indexes_share_one_change_scan(store, monkeypatch):
    scanned_tables = []
    original_changes_since = KeyedTable.changes_since

    def spy_changes_since(table, *args):
        scanned_tables.append(table.layout.name)
        return original_changes_since(table, *args)

    monkeypatch.setattr(KeyedTable, "changes_since", spy_changes_since)
    store._catch_up()
    assert sorted(scanned_tables) == ["created_pages", "domain_pages"]
    assert_same_rows(store.indexes["user_id"].lookup("6"), [("a.example", "1")])
    assert_same_rows(
        store.indexes["page_id"].lookup(str(STORED_ROW_COUNT)),
        [("a.example", str(STORED_ROW_COUNT))],
    )


def test_bucket_rewrite_scans_bucket_once(store, monkeypatch):
    scanned_row_counts = []
    original_write = VersionedTable._write

    def counting_write(table, df, *args):
        df.collect()
        scanned_row_counts.append(count_scanned_rows(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(VersionedTable, "_write", counting_write)
    store.indexes["user_id"].follow(store.tables["domain_pages"])
    assert sum(scanned_row_counts) == STORED_ROW_COUNT


def test_row_counts_merge_logs_only_for_last_run(spark, tmp_path):
    batches = [
        make_messages(
            make_record(user_id=day), None, first_offset=2 * day, time=at(day)
        )
        for day in (4, 7, 9)
    ]
    pages = [
        ("a.example", str(page_id), None, None, None)
        for page_id in range(STORED_ROW_COUNT)
    ]
    data_dir = write_tables(
        tmp_path,
        created_pages=[],
        for_user=[],
        domain_pages=pages,
        processed_topic=sum(batches, []),
    )
    counts_df = keep_serving_store_current(spark, data_dir)
    counts_df.collect()
    # Expect one scan for each of the four runs, plus one to match against the last log.
    assert (
        4 * STORED_ROW_COUNT
        <= count_scanned_rows(counts_df)
        < 5 * STORED_ROW_COUNT + SMALL_ROW_COUNT
    )
    assert_matches_sql(counts_df, "keep_serving_store_current", data_dir)


def test_all_keys_scans_untouched_partition_once(store):
    table = store.tables["for_user"]
    next_day_df = make_records_df(store.spark, make_record(created_at=at(10)))
    table.upsert(next_day_df)
    table.compact()
    table.upsert(next_day_df)
    keys_df = table.all_keys()
    assert len(keys_df.collect()) == STORED_ROW_COUNT + 3
    assert (
        STORED_ROW_COUNT
        < count_scanned_rows(keys_df)
        < STORED_ROW_COUNT + SMALL_ROW_COUNT
    )


def test_log_partitions_are_listed_without_scanning(spark, tmp_path, monkeypatch):
    times = ["0001-01-01T00:00:00+02:00", at(9), at(9), "9999-12-31T23:59:59-05:00"]
    table = KeyedTable(spark, str(tmp_path), CREATED_PAGES)
    table.upsert(make_records_df(spark, make_record(created_at=None)))
    assert table.files.partitions_of(table.files.read(), whole_files=True) == []
    table.upsert(
        make_records_df(spark, *[make_record(created_at=time) for time in times])
    )
    with cached(table.files.read()) as log_df:
        partitions = sorted(table.files.partitions_of(log_df, whole_files=True))
    monkeypatch.setattr(type(log_df), "collect", None)
    assert table.files.partitions_of(table.files.read(), whole_files=True) == partitions
    assert partitions == ["+10000-01-01", "0000-12-31", "2025-03-09"]
