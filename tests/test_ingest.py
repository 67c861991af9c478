"""Tests for streaming ingest: shutdown, failure recovery, continuous operation and monitoring."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pagetide.functions.times import DAY
from pagetide.plans.serving.hourly import hourly_domain_counts
from pagetide.schemas import (
    BINARY,
    FEED_LINE_SCHEMA,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    struct_of,
)
from pagetide.session import default_settings
from pagetide.sources import folders, parquet
from pagetide.sources.data_folder import input_topic
from pagetide.sources.feed import stream_feed_table, stream_feed_text
from pagetide.sources.journal import get_latest_run_folder
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.page_events import load_events
from pagetide.sources.progress import BatchEnd
from pagetide.sources.serving import ServingTables
from pagetide.sources.topics import FolderTopic, KafkaTopic, from_kafka, open_topic
from pagetide.streaming import ingest, raw_events
from pagetide.streaming.monitor import ProgressMonitor, ingest_progress_report
from pagetide.streaming.restart_drill import resume_after_stop
from pagetide.streaming.runner import StreamRunner, count_input_rows, await_streams
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    as_json,
    at,
    write_stream_input,
    make_event,
    make_df,
    make_messages,
    make_record,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

FAILURE_MESSAGE = "the disk is full"


def fail_writes_to(monkeypatch, table_name: str) -> None:
    original_upsert = KeyedTable.upsert

    def upsert_or_fail(table, records):
        if table.layout.name == table_name:
            raise OSError(FAILURE_MESSAGE)
        original_upsert(table, records)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_or_fail)


def test_table_write_failure_stops_pipeline_and_batch_retry_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        fail_writes_to(patch, "for_user")
        with pytest.raises(StreamingQueryException, match=FAILURE_MESSAGE):
            ingest.feed_to_hourly_report(spark, awkward_dir, target=str(tmp_path))
    assert not spark.streams.active
    report_df = ingest.feed_to_hourly_report(spark, awkward_dir, target=str(tmp_path))
    assert_matches_sql(report_df, "feed_to_hourly_report", awkward_dir)
    assert not ServingTables(spark, str(tmp_path))["for_user"].read().isEmpty()


def test_resume_after_stop_matches_uninterrupted_run(spark, awkward_dir, tmp_path):
    resume_after_stop(spark, awkward_dir, target=str(tmp_path))
    assert_matches_sql(
        resume_after_stop(spark, awkward_dir, target=str(tmp_path)),
        "resume_after_stop",
        awkward_dir,
    )
    tables = ServingTables(spark, get_latest_run_folder(spark, str(tmp_path)))
    assert_matches_sql(tables.read_all(), "rebuild_tables_from_input", awkward_dir)


def test_partially_failed_batch_is_written_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    move_counter = itertools.count()
    original_move = folders.move

    def move_or_fail(*args):
        if next(move_counter) == 2:
            raise OSError(FAILURE_MESSAGE)
        original_move(*args)

    monkeypatch.setattr(folders, "move", move_or_fail)
    with pytest.raises(StreamingQueryException, match=FAILURE_MESSAGE):
        raw_events.archive_full_events(spark, awkward_dir, str(tmp_path))
    archived_df = raw_events.archive_full_events(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(archived_df, "archive_full_events", awkward_dir)
    quarantined_df = spark.read.parquet(str(tmp_path / "non_events"))
    assert archived_df.count() + quarantined_df.count() == len(
        generate_edge_case_tables()["input_topic"]
    )


def test_serving_stream_compacts_logs_periodically(spark, tmp_path):
    for offset in range(3):
        topic_dir = write_stream_input(
            tmp_path / "topic",
            make_messages(make_record(page_id=offset), first_offset=offset),
        )
    stream_df = FolderTopic(topic_dir, {"maxFilesPerTrigger": "1"}).stream(spark)
    tables = ServingTables(spark, str(tmp_path))
    await_streams(
        ingest.start_serving(
            StreamRunner(spark, str(tmp_path / "progress")),
            stream_df,
            tables,
            compact_every=2,
        )
    )
    for table in tables.tables.values():
        assert_same_rows(
            table.read_detailed().select("origin"),
            [("snapshot",), ("snapshot",), ("log",)],
        )


def test_backlog_is_split_into_micro_batches_and_fully_counted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet, "BATCH_BYTES_PER_TASK", 1)
    for offset in range(3):
        raw_topic = FolderTopic(
            write_stream_input(
                tmp_path / "raw", make_messages(make_event(), first_offset=offset)
            )
        )
    runner = StreamRunner(spark, str(tmp_path / "progress"))
    flat_topic = FolderTopic(str(tmp_path / "flat"))
    (query,) = ingest.start_flattening(runner, raw_topic.stream(spark), flat_topic)
    assert count_input_rows(query) == 3
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]


def test_validation_routes_each_message_to_exactly_one_sink(
    spark, awkward_dir, tmp_path
):
    columns = ["msg_partition", "msg_offset", "msg_value"]
    invalid_df = raw_events.input_dead_letters(
        spark, awkward_dir, str(tmp_path)
    ).select(columns)
    valid_df = input_topic(spark, str(tmp_path)).read(spark).select(columns)
    assert_same_rows(
        valid_df.union(invalid_df),
        input_topic(spark, awkward_dir).read(spark).select(columns),
    )


def test_load_events_reads_archive_job_output(spark, awkward_dir, tmp_path):
    columns = ["event_id", "domain", "created_at"]
    archived_df = raw_events.archive_page_events(
        spark, awkward_dir, str(tmp_path)
    ).select(*columns, "performer.user_id")
    assert_same_rows(
        load_events(spark, str(tmp_path)).select(*columns, "user_id"), archived_df
    )
    write_tables(tmp_path, page_events=[{"event_id": "from before the archive"}])
    assert load_events(spark, str(tmp_path)).count() == archived_df.count() + 1


def test_pipeline_runs_until_stopped(spark, tmp_path):
    def make_data_line(line_id: int, text: str) -> list[tuple]:
        return [(line_id, 1, at(9), f"data: {text}")]

    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not ingest_future.done(), (
                ingest_future.done() and ingest_future.exception()
            )
            time.sleep(0.2)

    feed_dir = write_stream_input(
        tmp_path / "feed", make_data_line(0, "{cut off"), FEED_LINE_SCHEMA
    )
    target = str(tmp_path / "data")
    runner = StreamRunner(spark, str(tmp_path / "progress"), every="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        ingest_future = pool.submit(
            ingest.run_ingest, runner, stream_feed_table(spark, feed_dir), target
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 3)
            for count in (1, 2):
                write_stream_input(
                    tmp_path / "feed",
                    make_data_line(count, as_json(make_event(page_id=count))),
                    FEED_LINE_SCHEMA,
                )
                wait_until(
                    lambda: [
                        row[-1]
                        for row in collect_rows(hourly_domain_counts(spark, target))
                    ]
                    == [count]
                )
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    ingest_future.result()
    quarantined_df = spark.read.parquet(f"{target}/{ingest.INVALID_PAYLOADS}")
    assert_same_rows(quarantined_df.select("line_id", "payload"), [(0, "{cut off")])


def test_text_capture_line_ids_follow_file_and_line_order_across_splits(
    spark, tmp_path
):
    long_file_lines = [f"data: {number}" for number in range(300)]
    (tmp_path / "feed-2.txt").write_bytes("data: é\r\n\r\nid: 2".encode())
    (tmp_path / "feed-10.txt").write_text("\n".join(long_file_lines) + "\n")
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with default_settings(spark, small_split_settings):
        writer = (
            stream_feed_text(spark, str(tmp_path))
            .writeStream.format("memory")
            .queryName("text_capture")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    lines = collect_rows(
        spark.table("text_capture")
        .orderBy("line_id")
        .select("line_id", "connection_id", "line_text")
    )
    assert [line[1:] for line in lines] == [
        (2, "data: é"),
        (2, ""),
        (2, "id: 2"),
        *[(10, text) for text in long_file_lines],
    ]
    assert len({line[0] for line in lines}) == len(lines)


def test_topic_uri_parsing_and_kafka_options(spark):
    topic = open_topic("kafka://one:9092,two:9092/input", {"minPartitions": "64"})
    assert topic == KafkaTopic("one:9092,two:9092", "input", {"minPartitions": "64"})
    assert topic.source_options(spark) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "input",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }
    assert (
        topic.source_options(spark, after=at(9))["startingTimestamp"] == "1741478400000"
    )
    batch_end = BatchEnd(spark, "progress", [{"logOffset": 0}, {"input": {"0": 7}}], 0)
    assert topic.options_after(batch_end)["startingOffsets"] == '{"input": {"0": 7}}'
    assert topic.sink_options()["topic"] == "input"
    assert open_topic("s3a://somewhere/input") == FolderTopic("s3a://somewhere/input")
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://one:9092")


def test_from_kafka_converts_rows_to_message_schema(spark):
    kafka_schema = struct_of(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
    )
    messages_df = from_kafka(
        make_df(spark, kafka_schema, [(None, b"{}", "input", 2, 7, at(9))])
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert_same_rows(messages_df, [(at(9), 2, 7, b"{}")])


def test_progress_report_counts_all_messages(spark, awkward_dir):
    tables = generate_edge_case_tables()
    report_df = ingest_progress_report(spark, awkward_dir)
    assert_same_rows(
        report_df.select(
            "stream_name",
            "state",
            "messages_read",
            "backlog_messages",
            "failures",
            "is_stalled",
        ),
        [
            ("flatten_events", "stopped", len(tables["input_topic"]), 0, 0, False),
            ("serve_tables", "stopped", len(tables["processed_topic"]), 0, 0, False),
        ],
    )


def test_monitor_reports_batches_beyond_progress_retention_and_late_files_as_backlog(
    spark, tmp_path
):
    for offset in range(130):
        topic_dir = write_stream_input(
            tmp_path / "a topic", make_messages("{}", first_offset=offset)
        )
    topic = FolderTopic(topic_dir, {"maxFilesPerTrigger": "1"})
    runner = StreamRunner(spark, str(tmp_path / "progress"))
    monitor = ProgressMonitor(spark, str(tmp_path / "checks"), DAY)
    monitor.watch(
        runner,
        topic,
        lambda stream_df: [
            runner.start("discard", stream_df.writeStream.format("noop"))
        ],
    )
    monitor.wait()
    assert_same_rows(
        monitor.report().select("batches", "messages_read", "backlog_messages"),
        [(130, 130, 0)],
    )

    write_stream_input(
        tmp_path / "a topic", make_messages("{}", "{}", first_offset=130, time=at(1))
    )
    monitor.check()
    assert_same_rows(
        monitor.report(patience=timedelta(0)).select("backlog_messages", "is_stalled"),
        [(2, True)],
    )


def test_failed_writer_is_reported_as_stalled_until_caught_up(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(
        write_stream_input(
            tmp_path / "topic", make_messages(make_record(), make_record(page_id=2))
        )
    )
    runner = StreamRunner(spark, str(tmp_path / "progress"))
    tables = ServingTables(spark, str(tmp_path), ["for_user"])

    def run_monitored_stream() -> None:
        monitor = ProgressMonitor(spark, str(tmp_path / "checks"))
        monitor.watch(
            runner,
            topic,
            lambda stream_df: ingest.start_serving(runner, stream_df, tables),
        )
        monitor.wait()

    def get_status():
        return (
            ProgressMonitor(spark, str(tmp_path / "checks"))
            .report(patience=timedelta(0))
            .first()
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_writes_to(patch, "for_user")
        run_monitored_stream()
    failed_status = get_status()
    assert (
        failed_status.state,
        failed_status.backlog_messages,
        failed_status.is_stalled,
    ) == ("failed", 2, True)
    assert FAILURE_MESSAGE in failed_status.last_error

    run_monitored_stream()
    recovered_status = get_status()
    assert (
        recovered_status.messages_read,
        recovered_status.backlog_messages,
        recovered_status.failures,
    ) == (2, 0, 1)
    assert not recovered_status.is_stalled
