"""Tests for the query plan properties that determine performance on large tables."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pagetide.decoding.events import flatten_to_record_messages
from pagetide.decoding.records import load_records
from pagetide.plans.activity.content import account_age_mix
from pagetide.plans.activity.rolling import rolling_top_users
from pagetide.plans.serving.hourly import hourly_domain_counts
from pagetide.plans.serving.lookups import page_by_id, pages_by_user
from pagetide.plans.serving.users import get_top_users, named_users_in_range
from pagetide.schemas import FEED_LINE_SCHEMA
from pagetide.session import default_settings
from pagetide.sources.data_folder import input_topic, load_table
from pagetide.sources.feed import stream_feed_table
from pagetide.sources.serving import ServingTables
from pagetide.streaming.ingest import run_ingest
from pagetide.streaming.runner import StreamRunner
from tests.builders import (
    as_json,
    at,
    write_stream_input,
    make_event,
    make_messages,
    write_tables,
)
from tests.comparing import get_physical_plan, count_shuffled_rows


@pytest.fixture(scope="module")
def live_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Return a directory of serving tables that have both a snapshot and a change log."""
    folder = str(tmp_path_factory.mktemp("live"))
    records = load_records(spark, awkward_dir)
    ServingTables(spark, folder).rebuild(records.filter(F.col("msg_partition") == 0))
    ServingTables(spark, folder).upsert(records.filter(F.col("msg_partition") != 0))
    return folder


@pytest.mark.parametrize("report", [hourly_domain_counts, named_users_in_range])
def test_time_range_prunes_date_partitions_in_snapshot_and_log(spark, live_dir, report):
    plan = get_physical_plan(report(spark, live_dir))
    scan_count = plan.count("ReadSchema")
    assert (
        len(re.findall(r"PartitionFilters: .*created_date.* >= ", plan))
        == scan_count
        > 0
    )
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(created_at", plan))
        == scan_count
    )


def test_user_filter_is_pushed_down_to_snapshot_but_not_log(spark, live_dir):
    assert (
        get_physical_plan(pages_by_user(spark, live_dir, "9")).count(
            "EqualTo(user_id,9)"
        )
        == 1
    )


def test_lookup_on_ingested_table_shuffles_only_log_rows(spark, tmp_path):
    def ingest(page_ids: range, first_line: int) -> None:
        lines = [
            (
                first_line + n,
                1,
                at(9),
                f"data: {as_json(make_event(page_id=n, user_id=n % 2))}",
            )
            for n in page_ids
        ]
        feed = stream_feed_table(
            spark, write_stream_input(tmp_path / "feed", lines, FEED_LINE_SCHEMA)
        )
        run_ingest(StreamRunner(spark, str(tmp_path / "progress")), feed, str(tmp_path))

    ingest(range(5000), first_line=0)
    ServingTables(spark, str(tmp_path), ["domain_pages"]).compact()
    ingest(range(1), first_line=5000)
    # Simulate a large table: the log fits under the broadcast threshold but the snapshot does not.
    with default_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "8k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        user_pages = pages_by_user(spark, str(tmp_path), "0")
        assert len(user_pages.collect()) == 2500
    assert count_shuffled_rows(user_pages) <= 5


def test_compacted_table_is_read_without_shuffle(spark, awkward_dir, tmp_path):
    tables = ServingTables(spark, str(tmp_path))
    tables.upsert(load_records(spark, awkward_dir))
    tables.compact()
    assert "Exchange" not in get_physical_plan(tables.read_all())


def test_flattening_needs_no_shuffle(spark, awkward_dir):
    assert "Exchange" not in get_physical_plan(
        flatten_to_record_messages(input_topic(spark, awkward_dir).read(spark))
    )


def test_large_input_file_does_not_add_shuffle(spark, tmp_path):
    write_tables(
        tmp_path, processed_topic=make_messages(random.Random(0).randbytes(5 * 2**20))
    )
    assert "Exchange" not in get_physical_plan(load_records(spark, str(tmp_path)))


def test_filters_on_decoded_fields_do_not_reparse_json(spark, awkward_dir):
    records = load_records(spark, awkward_dir)
    assert get_physical_plan(records.dropna().filter("user_is_bot")).count(
        "from_json"
    ) == get_physical_plan(records).count("from_json")


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        get_top_users(load_table(spark, awkward_dir, "for_user"), 20)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(page_by_id(spark, awkward_dir))
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_physical_plan(rolling_top_users(spark, awkward_dir)),
    )


def test_schema_pruning_reads_only_required_event_fields(spark, awkward_dir):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_physical_plan(account_age_mix(spark, awkward_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "event_id",
        "domain",
        "created_at",
        "performer",
        "user_id",
        "user_registration_dt",
    ]
