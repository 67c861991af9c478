"""Auxiliary jobs on the raw topic: validating messages and archiving full events.

Each job parses a message once, routes it deterministically to one of two sinks, and writes both exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.decoding.events import (
    select_events,
    select_non_objects,
    parse_with_full_schema,
    with_rejection_reason,
)
from pagetide.schemas import MESSAGE_SCHEMA, STRING, struct_of
from pagetide.sources.data_folder import INPUT_TOPIC, input_topic
from pagetide.sources.folders import join_path, make_folder
from pagetide.sources.page_events import EVENT_ARCHIVE, to_page_events, read_archive
from pagetide.sources.parquet import append_idempotent, read_parquet
from pagetide.sources.topics import FolderTopic, Topic
from pagetide.streaming.runner import (
    StreamRunner,
    prepare_backlog_run,
    fan_out_sink,
    await_streams,
)

DEAD_LETTER_SCHEMA = struct_of(MESSAGE_SCHEMA, reason=STRING)


def start_screening(
    runner: StreamRunner, messages: DataFrame, target: Topic, quarantine: str
) -> list[StreamingQuery]:
    """Forward valid messages unchanged, and write invalid ones to a dead-letter table with the rejection reason."""
    target.create_if_absent(runner.spark)
    make_folder(runner.spark, quarantine)
    is_valid = F.col("reason").isNull()
    writer = fan_out_sink(
        with_rejection_reason(messages),
        lambda batch, batch_key: target.publish(batch.filter(is_valid), batch_key),
        lambda batch, batch_key: append_idempotent(
            batch.filter(~is_valid), quarantine, batch_key
        ),
    )
    return [runner.start("screen_events", writer)]


def start_archiving(
    runner: StreamRunner, messages: DataFrame, target: str, quarantine: str
) -> list[StreamingQuery]:
    """Archive JSON objects partitioned by ``event_date``, and quarantine all other messages as raw bytes."""
    make_folder(runner.spark, target)
    writer = fan_out_sink(
        parse_with_full_schema(messages),
        lambda parsed, batch_key: append_idempotent(
            select_events(parsed), target, batch_key, partition_by="event_date"
        ),
        lambda parsed, batch_key: append_idempotent(
            select_non_objects(parsed), quarantine, batch_key
        ),
    )
    return [runner.start("archive_events", writer)]


def input_dead_letters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the raw topic, and return the messages that would silently lose fields downstream."""
    runner, target = prepare_backlog_run(spark, "screen", target)
    valid_topic = FolderTopic(join_path(target, INPUT_TOPIC))
    quarantine = join_path(target, "dead_letters")
    await_streams(
        start_screening(
            runner, input_topic(spark, data_dir).stream(spark), valid_topic, quarantine
        )
    )
    return read_parquet(spark, quarantine, DEAD_LETTER_SCHEMA).select(
        "msg_partition", "msg_offset", "reason", "msg_value"
    )


def archive_full_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the raw topic using the full typed event schema, and return the archive."""
    runner, target = prepare_backlog_run(spark, "archive", target)
    archive = join_path(target, EVENT_ARCHIVE)
    quarantine = join_path(target, "non_events")
    await_streams(
        start_archiving(
            runner, input_topic(spark, data_dir).stream(spark), archive, quarantine
        )
    )
    return read_archive(spark, archive)


def archive_page_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the raw topic, and return the events in the schema used by the analyses and models."""
    return to_page_events(archive_full_events(spark, data_dir, target))
