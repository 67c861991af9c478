"""Commands that run streaming jobs. Each takes a source, a target and a checkpoint directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetide.catalog import LIVE_VIEWS
from pagetide.cli.arguments import TOPIC, add_command, add_spark_options
from pagetide.maintenance.store import ServingStore
from pagetide.sources.feed import stream_feed_table, stream_feed_text
from pagetide.sources.serving import ServingTables
from pagetide.sources.topics import Topic, open_topic
from pagetide.streaming.ingest import (
    run_ingest,
    start_flattening,
    start_publishing,
    start_serving,
)
from pagetide.streaming.monitor import ProgressMonitor
from pagetide.streaming.raw_events import start_archiving, start_screening
from pagetide.streaming.runner import StreamRunner, await_streams

_FEED_READERS = {"parquet": stream_feed_table, "text": stream_feed_text}


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    _add_feed_arguments(
        add_command(subparsers, "ingest", _ingest),
        "the data folder for both topics and the tables",
    )

    publish_parser = _add_feed_arguments(
        add_command(subparsers, "publish-feed", _publish_feed),
        f"the raw topic: {TOPIC}",
    )
    publish_parser.add_argument(
        "--quarantine", required=True, help="the folder for invalid payloads"
    )

    _add_topic_arguments(
        add_command(subparsers, "flatten-events", _flatten_events),
        "raw",
        f"the processed topic: {TOPIC}",
    )

    serve_parser = _add_topic_arguments(
        add_command(subparsers, "serve-tables", _serve_tables),
        "processed",
        "the tables' data folder",
    )
    serve_parser.add_argument(
        "--compact-every",
        type=int,
        metavar="BATCHES",
        help="compact a log once it is this long",
    )
    _add_topic_arguments(
        add_command(subparsers, "serve-store", _serve_store),
        "processed",
        "the store's data folder",
    )

    screen_parser = _add_topic_arguments(
        add_command(subparsers, "screen-events", _screen_events),
        "raw",
        f"the clean topic: {TOPIC}",
    )
    screen_parser.add_argument(
        "--quarantine", required=True, help="the folder for faulty messages"
    )

    archive_parser = _add_topic_arguments(
        add_command(subparsers, "archive-events", _archive_events),
        "raw",
        "the archive's folder",
    )
    archive_parser.add_argument(
        "--quarantine",
        required=True,
        help="the folder for messages that are no JSON objects",
    )

    view_parser = _add_topic_arguments(
        add_command(subparsers, "live-view", _live_view),
        "processed",
        "the folder that holds the view",
    )
    view_parser.add_argument("view", choices=LIVE_VIEWS)
    view_parser.add_argument(
        "--baseline",
        help="the data folder with the stored table that the view starts from, if any",
    )


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Run the full ingest pipeline from feed lines to the serving tables, failing if any stage fails."""
    run_ingest(
        _create_runner(spark, arguments),
        _read_feed_stream(spark, arguments),
        arguments.target,
    )


def _publish_feed(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the JSON payloads of a feed capture to the raw topic."""
    lines = _read_feed_stream(spark, arguments)
    await_streams(
        start_publishing(
            _create_runner(spark, arguments),
            lines,
            _open_target_topic(arguments),
            arguments.quarantine,
        )
    )


def _flatten_events(spark: SparkSession, arguments: Namespace) -> None:
    """Flatten nested events from the raw topic into records on the processed topic."""
    _run_topic_stream(spark, arguments, start_flattening, _open_target_topic(arguments))


def _serve_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert the processed topic into the three serving tables."""
    _run_topic_stream(
        spark,
        arguments,
        start_serving,
        ServingTables(spark, arguments.target),
        arguments.compact_every,
    )


def _serve_store(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert the processed topic into the serving tables, keeping both indexes and the hourly summary in sync."""
    _run_topic_stream(spark, arguments, ServingStore(spark, arguments.target).follow)


def _screen_events(spark: SparkSession, arguments: Namespace) -> None:
    """Forward valid raw messages unchanged and quarantine the rest with a rejection reason."""
    _run_topic_stream(
        spark,
        arguments,
        start_screening,
        _open_target_topic(arguments),
        arguments.quarantine,
    )


def _archive_events(spark: SparkSession, arguments: Namespace) -> None:
    """Archive the raw topic's events with all their fields, typed and partitioned by day."""
    _run_topic_stream(
        spark, arguments, start_archiving, arguments.target, arguments.quarantine
    )


def _live_view(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally update a live view from the processed topic."""
    view = LIVE_VIEWS[arguments.view](spark, arguments.target)
    if arguments.baseline:
        view.take_baseline(arguments.baseline)
    _run_topic_stream(spark, arguments, view.follow, _open_source_topic(arguments))


def _run_topic_stream(
    spark: SparkSession,
    arguments: Namespace,
    start: Callable[..., list[StreamingQuery]],
    *outputs: object,
) -> None:
    runner = _create_runner(spark, arguments)
    source = _open_source_topic(arguments)
    if arguments.monitor:
        monitor = ProgressMonitor(spark, arguments.monitor)
        monitor.watch(
            runner, source, lambda messages: start(runner, messages, *outputs)
        )
        monitor.wait()
    else:
        await_streams(start(runner, source.stream(spark), *outputs))


def _create_runner(spark: SparkSession, arguments: Namespace) -> StreamRunner:
    return StreamRunner(spark, arguments.progress, arguments.every)


def _read_feed_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return _FEED_READERS[arguments.format](
        spark, arguments.source, dict(arguments.source_options)
    )


def _open_source_topic(arguments: Namespace) -> Topic:
    return open_topic(arguments.source, dict(arguments.source_options))


def _open_target_topic(arguments: Namespace) -> Topic:
    return open_topic(arguments.target, dict(arguments.target_options))


def _add_feed_arguments(parser: ArgumentParser, target: str) -> ArgumentParser:
    _add_location_arguments(parser, "the feed capture", target)
    parser.add_argument(
        "--format",
        choices=_FEED_READERS,
        default="parquet",
        help="how the capture is kept",
    )
    return parser


def _add_topic_arguments(
    parser: ArgumentParser, topic: str, target: str
) -> ArgumentParser:
    _add_location_arguments(parser, f"the {topic} topic: {TOPIC}", target)
    parser.add_argument(
        "--monitor",
        help="a folder of this job's own in which to record throughput and backlog",
    )
    return parser


def _add_location_arguments(parser: ArgumentParser, source: str, target: str) -> None:
    parser.add_argument("--source", required=True, help=source)
    parser.add_argument("--target", required=True, help=target)
    parser.add_argument(
        "--progress",
        required=True,
        help="the folder in which the job saves how far it has got",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="run until stopped, looking for more at this interval, such as '30 seconds'; "
        "without it the job ends when its backlog is done",
    )
    add_spark_options(parser, "source", "maxFilesPerTrigger=1000")
    if TOPIC in target:
        add_spark_options(parser, "target", "kafka.compression.type=zstd")
