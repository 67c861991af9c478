"""Test table writes: upserts, compaction, repairs, indexes and the hourly summary."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagetide.decoding.records import load_records
from pagetide.maintenance.changes import page_change_feed
from pagetide.maintenance.hourly_summary import HourlySummary, refresh_hourly_counts
from pagetide.maintenance.indexes import PageIndex, maintain_page_indexes
from pagetide.maintenance.upserts import merge_table
from pagetide.plans.serving.hourly import count_pages_per_hour
from pagetide.schemas import MESSAGE_METADATA_SCHEMA
from pagetide.sources import folders, versioned
from pagetide.sources.data_folder import load_table, processed_topic
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.serving import CREATED_PAGES, DOMAIN_PAGES, ServingTables
from tests.builders import at, make_messages, make_record, make_records_df, write_tables
from tests.comparing import (
    STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
)

FAILURE_MESSAGE = "the disk is full"


def inject_failure(df):
    """Return a copy of ``df`` that raises an error when evaluated."""
    return df.withColumn(
        "page_title",
        F.when(F.col("msg_offset") >= 0, F.raise_error(FAILURE_MESSAGE)).cast("string"),
    )


def read_titles(table: KeyedTable) -> dict[str, str | None]:
    pairs = collect_rows(table.read().select("page_id", "page_title"))
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


@pytest.fixture
def pages(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path), DOMAIN_PAGES)
    table.upsert(
        make_records_df(
            spark,
            make_record(page_title="one"),
            make_record(page_id=2, page_title="two"),
            first_offset=10,
        )
    )
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    ServingTables(spark, str(tmp_path)).create_if_absent()
    df = load_table(spark, str(tmp_path), "domain_pages")
    assert df.columns == DOMAIN_PAGES.columns
    assert df.isEmpty()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table for_user"):
        load_table(spark, str(tmp_path), "for_user")


def test_load_fails_when_export_and_live_table_both_exist(spark, pages, tmp_path):
    with pytest.raises(ValueError, match="both as an export and as a live table"):
        load_table(spark, write_tables(tmp_path, domain_pages=[]), "domain_pages")


def test_opening_table_does_not_scan_commit_history(
    spark, pages, tmp_path, monkeypatch
):
    pages.compact()
    manifest_dir = tmp_path / DOMAIN_PAGES.name / "_rewrites"
    first_manifest = json.loads((manifest_dir / "000000001.json").read_text())
    for rewrite_id in range(2, 10_001):
        (manifest_dir / f"{rewrite_id:09d}.json").write_text(
            json.dumps(first_manifest | {"rewrites": rewrite_id})
        )
    calls, original_locate = [], folders._locate
    monkeypatch.setattr(
        folders, "_locate", lambda *args: calls.append(args) or original_locate(*args)
    )
    monkeypatch.delattr(folders, "list_names")

    reopened_table = KeyedTable(spark, str(tmp_path), DOMAIN_PAGES)
    reopened_table.upsert(make_records_df(spark, make_record(page_id=3)))
    reopened_table.compact()
    assert read_titles(reopened_table) == {"1": "one", "2": "two", "3": "Title"}
    assert (manifest_dir / "000010001.json").exists() and len(calls) < 80


def test_second_concurrent_rewrite_is_rejected(spark, pages):
    stale_writer = pages.files.pinned()
    pages.rebuild(make_records_df(spark, make_record(page_id=3)))
    with pytest.raises(FileExistsError):
        stale_writer.replace_log(stale_writer.read())
    assert read_titles(pages) == {"3": "Title"}


@pytest.mark.parametrize("is_compacted", [False, True])
def test_upsert_keeps_latest_message_regardless_of_write_order(
    spark, pages, is_compacted
):
    if is_compacted:
        pages.compact()
    pages.upsert(
        make_records_df(spark, make_record(page_title="stale"), first_offset=5)
    )
    pages.upsert(
        make_records_df(
            spark,
            make_record(page_id=2, page_title=None, created_at=at(1)),
            first_offset=20,
        )
    )
    assert read_titles(pages) == {"1": "one", "2": None}


def test_failed_write_leaves_table_unchanged(spark, pages):
    for write in (pages.upsert, pages.rebuild):
        with pytest.raises(Exception, match=FAILURE_MESSAGE):
            write(inject_failure(make_records_df(spark, make_record(page_id=3))))
        assert read_titles(pages) == {"1": "one", "2": "two"}
    pages.rebuild(make_records_df(spark, make_record(page_id=3)))
    assert read_titles(pages) == {"3": "Title"}


def test_rebuild_replaces_no_tables_if_any_write_fails(spark, tmp_path):
    tables = ServingTables(spark, str(tmp_path))
    tables.rebuild(make_records_df(spark, make_record()))
    failing_inputs = {"for_user": inject_failure(make_records_df(spark, make_record()))}
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        tables.rebuild(make_records_df(spark, make_record(page_id=2)), failing_inputs)
    assert_same_rows(tables.read_all().select("page_id"), [("1",)] * 3)


def test_interrupted_compaction_leaves_table_readable(pages):
    _, log_df = pages.files.snapshot_and_log()
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        pages.files.replace_log(
            inject_failure(log_df), fresh_log=log_df.filter(F.col("page_id") == "2")
        )
    assert read_titles(pages) == {"1": "one", "2": "two"}
    pages.compact(keep_in_log=F.col("page_id") == "2")
    assert_same_rows(
        pages.read_detailed().select("page_id", "origin"),
        [("1", "snapshot"), ("2", "log")],
    )


def test_compaction_preserves_concurrent_write(spark, pages):
    pinned_table = pages.files.pinned()
    pages.upsert(
        make_records_df(spark, make_record(page_title="meanwhile"), first_offset=20)
    )
    pinned_table.replace_log(pinned_table.read())
    assert read_titles(pages) == {"1": "meanwhile", "2": "two"}


def test_reads_are_snapshot_isolated_and_superseded_dirs_are_not_deleted(spark, pages):
    previous_df = pages.read()
    pages.rebuild(make_records_df(spark, make_record(page_id=3)))
    (superseded_dir,) = pages.files.superseded_folders()
    assert previous_df.count() == 2
    assert all(Path(superseded_dir).name in path for path in previous_df.inputFiles())
    assert not any(
        Path(superseded_dir).name in path for path in pages.read().inputFiles()
    )


def test_log_is_compacted_only_when_fragmented(spark, pages, monkeypatch):
    monkeypatch.setattr(versioned, "MANY_VERSIONS", 2)
    pages.compact_if_fragmented()
    assert not pages.files.superseded_folders()
    pages.upsert(make_records_df(spark, make_record(page_id=3)))
    pages.compact_if_fragmented()
    assert_same_rows(pages.read_detailed().select("origin"), [("snapshot",)] * 3)


def test_repair_and_compaction_rewrite_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), CREATED_PAGES)
    table.rebuild(
        make_records_df(spark, *[make_record(created_at=at(day)) for day in (5, 6, 7)])
    )
    original_files = set(table.read().inputFiles())
    corrections_df = make_records_df(
        spark,
        *[make_record(created_at=at(d), user_is_bot=True) for d in (5, 6)],
        first_offset=9,
    )

    def get_rewritten_days() -> set[str]:
        return {
            Path(path).parent.name[-2:]
            for path in set(table.read().inputFiles()) ^ original_files
        }

    def read_bot_flags() -> list[bool]:
        return [is_bot for *_, is_bot in sorted(collect_rows(table.read()))]

    for _ in range(2):
        table.repair_day(date(2025, 3, 6), corrections_df)
        assert read_bot_flags() == [False, True, False]
        assert get_rewritten_days() == {"06"}

    table.upsert(corrections_df)
    table.compact()
    assert read_bot_flags() == [True, True, False]
    assert get_rewritten_days() == {"05", "06"}


def test_date_partitions_support_extreme_dates(spark, tmp_path):
    times = [
        "0001-01-01T00:00:00+02:00",
        "0001-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-05:00",
    ]
    records_df = make_records_df(
        spark, *[make_record(created_at=time) for time in times]
    )
    table = KeyedTable(spark, str(tmp_path), CREATED_PAGES)
    summary = HourlySummary(spark, str(tmp_path / "summary"))
    for _ in range(2):
        summary.refresh(table.read(), records_df)
        table.upsert(records_df)
        table.compact()
    assert_same_rows(
        table.read().select(F.unix_millis("created_at")),
        records_df.select(F.unix_millis("created_at")),
    )
    assert_same_rows(summary.read().select("number_of_pages"), [(1,)] * len(times))


def test_record_is_rejected_only_by_tables_whose_key_is_null(spark, tmp_path):
    tables = ServingTables(spark, str(tmp_path))
    anonymous_payload = b'{"domain":"","page_id":1,"created_at":"2025-03-09T00:00"}'
    for _ in range(2):
        tables.upsert(make_records_df(spark, anonymous_payload, b"oops"))
    assert_same_rows(
        tables.read_all().select("table_name"), [("created_pages",), ("domain_pages",)]
    )
    assert_same_rows(
        tables.rejected.read().drop("msg_partition", "msg_offset"),
        [
            ("for_user", "null_key", ["user_id"], anonymous_payload),
            (
                "created_pages",
                "malformed",
                ["domain", "page_id", "created_at"],
                b"oops",
            ),
            ("for_user", "malformed", ["user_id", "page_id", "created_at"], b"oops"),
            ("domain_pages", "malformed", ["domain", "page_id"], b"oops"),
        ],
    )


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    records_df = load_records(spark, awkward_dir)
    merged_once = merge_table(
        "for_user",
        load_table(spark, awkward_dir, "for_user"),
        records_df,
        str(tmp_path),
    )
    merged_twice = merge_table(
        "for_user", merged_once.read(), records_df, str(tmp_path)
    )
    assert_matches_sql(merged_twice.read(), "upsert_for_user", awkward_dir)


def test_change_feed_replay_matches_upserted_table(spark, awkward_dir):
    rows_by_key = {
        row[:2]: row
        for row in collect_rows(load_table(spark, awkward_dir, "domain_pages"))
    }
    messages_df = processed_topic(spark, awkward_dir).read(spark)
    changes_df = (
        page_change_feed(spark, awkward_dir)
        .join(messages_df, ["msg_partition", "msg_offset"])
        .orderBy(MESSAGE_METADATA_SCHEMA.names)
    )
    for row in collect_rows(
        changes_df.select(
            "domain", "page_id", "new_user_id", "new_page_title", "new_created_at"
        )
    ):
        rows_by_key[row[:2]] = row
    assert_same_rows(
        run_sql(STATEMENTS["upsert_domain_pages"], awkward_dir),
        list(rows_by_key.values()),
    )


def test_maintained_indexes_match_full_rebuild_and_lookups_prune_buckets(
    spark, awkward_dir, tmp_path
):
    large_cluster_session = spark.newSession()
    large_cluster_session.conf.set("spark.sql.shuffle.partitions", "100")
    for session in (spark, large_cluster_session):
        maintain_page_indexes(session, awkward_dir, target=str(tmp_path))
    upserted = run_sql(STATEMENTS["upsert_domain_pages"], awkward_dir)
    for column, value in [("user_id", "7001"), ("page_id", "4242")]:
        index = PageIndex(spark, str(tmp_path), column)
        entries = collect_rows(
            upserted.select([column, "domain", "page_id"]).drop_null()
        )
        assert_same_rows(index.read().drop("bucket"), entries)
        assert_same_rows(
            index.lookup(value), [entry[1:] for entry in entries if entry[0] == value]
        )
        assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(
            index.lookup(value)
        )


@pytest.mark.parametrize("last_user", [7, 5])
def test_page_reassigned_across_runs_is_indexed_once(spark, tmp_path, last_user):
    for offset, user_id in enumerate([6, last_user]):
        messages = make_messages(make_record(user_id=user_id), first_offset=offset)
        data_dir = write_tables(
            tmp_path,
            domain_pages=[("a.example", "1", "5", None, at(1))],
            processed_topic=messages,
        )
        maintain_page_indexes(spark, data_dir, target=str(tmp_path / "indexes"))
    index = PageIndex(spark, str(tmp_path / "indexes"), "user_id")
    assert_same_rows(index.read().drop("bucket"), [(str(last_user), "a.example", "1")])


def test_indexes_stay_in_sync_with_live_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), DOMAIN_PAGES)
    records = []
    for batch in (
        [make_record(user_id=6)],
        [make_record(user_id=7), make_record(page_id=2, user_id=8)],
    ):
        records += batch
        table.upsert(make_records_df(spark, *records))
        maintain_page_indexes(
            spark,
            write_tables(tmp_path, processed_topic=make_messages(*records)),
            str(tmp_path / "indexes"),
        )
    for column in DOMAIN_PAGES.lookup_columns:
        index = PageIndex(spark, str(tmp_path / "indexes"), column)
        assert_same_rows(
            index.read().drop("bucket"),
            table.read().selectExpr(f"{column} AS v", "domain", "page_id"),
        )


@pytest.mark.parametrize(
    "filter_words", [1, 1024], ids=["full_filter", "sparse_filter"]
)
def test_index_update_handles_nulls_duplicates_and_empty_input(
    spark, tmp_path, monkeypatch, filter_words
):
    def make_pages_df(*pairs: tuple):
        return make_records_df(
            spark,
            *[
                make_record(page_id=page_id, user_id=user_id)
                for page_id, user_id in pairs
            ],
        )

    monkeypatch.setattr("pagetide.operators.key_filter._WORDS", filter_words)
    index = PageIndex(spark, str(tmp_path), "user_id")
    index.build(
        make_pages_df(
            (1, 5), (2, 5), (3, None), (4, 5), (4, 5), (5, 5), (5, 5), (None, 5)
        )
    )
    index.update(make_pages_df((1, None), (2, 5), (3, ""), (4, 6), (4, 6), (6, None)))
    index.update(make_pages_df())
    entries = [("2", "5"), ("3", ""), ("4", "6"), ("5", "5"), ("5", "5"), (None, "5")]
    assert_same_rows(index.read().select("page_id", "index_value"), entries)


def test_lagging_index_catches_up_when_synced_with_another(spark, pages, tmp_path):
    user_index, page_index = (
        PageIndex(spark, str(tmp_path), column)
        for column in DOMAIN_PAGES.lookup_columns
    )
    page_index.follow(pages, alongside=[user_index])
    pages.upsert(make_records_df(spark, make_record(user_id=6), first_offset=20))
    page_index.follow(pages)
    pages.upsert(
        make_records_df(
            spark,
            make_record(page_id=2, user_id=7),
            make_record(page_id=3),
            first_offset=0,
        )
    )
    page_index.follow(pages, alongside=[user_index])
    assert_same_rows(
        user_index.read().select("page_id", "index_value"),
        [("1", "6"), ("2", "5"), ("3", "5")],
    )
    assert_same_rows(page_index.read().select("index_value"), [("1",), ("2",), ("3",)])


def test_repeated_updates_do_not_rewrite_untouched_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MANY_VERSIONS", 1)
    index = PageIndex(spark, str(tmp_path), "user_id")
    summary = HourlySummary(spark, str(tmp_path / "summary"))
    untouched_df = make_records_df(
        spark, make_record(page_id=9, user_id=9, created_at=at(1))
    )
    index.build(untouched_df)
    summary.recount(untouched_df)
    original_files = {*index.read().inputFiles(), *summary.read().inputFiles()}
    for user_id in (5, 6):
        index.update(make_records_df(spark, make_record(user_id=user_id)))
        summary.add(
            count_pages_per_hour(make_records_df(spark, make_record()), "user_is_bot")
        )
    index.compact()
    assert original_files <= {*index.read().inputFiles(), *summary.read().inputFiles()}
    assert_same_rows(index.read().select("index_value"), [("9",), ("6",)])


def test_incremental_refresh_recovers_after_failure(spark, tmp_path, monkeypatch):
    def refresh(*records: dict, first_offset: int):
        existing_rows = [("a.example", "0", at(9, "13:00"), False)]
        messages = make_messages(*records, first_offset=first_offset)
        data_dir = write_tables(
            tmp_path, created_pages=existing_rows, processed_topic=messages
        )
        return refresh_hourly_counts(spark, data_dir, str(tmp_path / "summary")).drop(
            "hour_start", "domain"
        )

    assert_same_rows(refresh(make_record(), first_offset=10), [(False, 1, 2)])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(HourlySummary, "add")
        refresh(make_record(page_id=2), first_offset=11)
    stale_record = make_record(user_is_bot=True)
    correction = make_record(page_id=0, user_is_bot=None)
    assert_same_rows(
        refresh(stale_record, correction, first_offset=0), [(False, 3, 2), (None, 0, 1)]
    )
    summary_df = HourlySummary(spark, str(tmp_path / "summary")).read()
    assert_same_rows(
        summary_df.select("user_is_bot", "number_of_pages"), [(False, 2), (None, 1)]
    )


def test_summary_refresh_matches_full_recount_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    assert not refresh_hourly_counts(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert refresh_hourly_counts(spark, awkward_dir, str(tmp_path)).isEmpty()
    recount_query = f"""SELECT date_trunc('hour', created_at), domain, user_is_bot, count(*)
                  FROM ({STATEMENTS["upsert_created_pages"]}) GROUP BY ALL"""
    assert_same_rows(
        HourlySummary(spark, str(tmp_path)).read(), run_sql(recount_query, awkward_dir)
    )


def test_summary_drops_day_when_counts_reach_zero(spark, tmp_path):
    summary = HourlySummary(spark, str(tmp_path))
    summary.recount(
        make_records_df(
            spark, make_record(created_at=at(5)), make_record(created_at=at(6))
        )
    )
    summary.add(
        summary.read()
        .filter(F.col("hour_start") == at(5))
        .withColumn("number_of_pages", F.lit(-1))
    )
    assert_same_rows(summary.read(), [(at(6), "a.example", False, 1)])


def test_materialize_writes_to_shared_dir(spark):
    (path,) = folders.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get(folders.SHARED_FOLDER_SETTING) in path
