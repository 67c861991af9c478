"""Commands for in-place maintenance of the serving tables in a data directory."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pagetide.cli.arguments import TOPIC, add_command, add_spark_options
from pagetide.decoding.records import decode_records
from pagetide.maintenance.indexes import PageIndex
from pagetide.maintenance.upserts import rebuild_tables
from pagetide.schemas import struct_of
from pagetide.sources.data_folder import TABLE_SCHEMAS
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.parquet import read_parquet
from pagetide.sources.serving import DOMAIN_PAGES, SERVING_LAYOUTS, ServingTables
from pagetide.sources.topics import open_topic
from pagetide.sources.versioned import VersionedTable


def add_commands(subparsers) -> None:
    """Register the table maintenance subcommands."""
    load_parser = _add_table_arguments(
        add_command(subparsers, "load-table", _load_table)
    )
    load_parser.add_argument("table", choices=SERVING_LAYOUTS)
    load_parser.add_argument(
        "--source",
        required=True,
        help="a Parquet export of the table, with one row per key",
    )

    _add_source_topic_arguments(
        _add_table_arguments(
            add_command(subparsers, "rebuild-tables", _rebuild_tables)
        ),
        "raw",
    )

    repair_parser = _add_source_topic_arguments(
        _add_table_arguments(add_command(subparsers, "repair-day", _repair_day)),
        "processed",
    )
    repair_parser.add_argument(
        "table",
        choices=[name for name, layout in SERVING_LAYOUTS.items() if layout.by_day],
    )
    repair_parser.add_argument(
        "day", type=date.fromisoformat, help="a UTC date, such as 2025-03-06"
    )

    _add_table_arguments(add_command(subparsers, "compact-tables", _compact_tables))

    indexes_parser = add_command(subparsers, "compact-indexes", _compact_indexes)
    indexes_parser.add_argument(
        "--target", required=True, help="the folder that holds the indexes"
    )

    unused_folders_parser = add_command(
        subparsers, "unused-folders", _list_unused_folders
    )
    unused_folders_parser.add_argument(
        "tables",
        nargs="+",
        metavar="TABLE",
        help="the folder of a serving table or live view",
    )


def _load_table(spark: SparkSession, arguments: Namespace) -> None:
    """Initialize a serving table from an export. Later writes take precedence over the loaded rows."""
    _table(spark, arguments).load(
        read_parquet(spark, arguments.source, TABLE_SCHEMAS[arguments.table])
    )


def _rebuild_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the three serving tables from all messages retained in the raw topic. Stop ingest first."""
    rebuild_tables(
        _read_messages(spark, arguments), arguments.target, arguments.by_offset
    )


def _repair_day(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert one day's records from the processed topic, rewriting only that day's partition."""
    _table(spark, arguments).repair_day(
        arguments.day, decode_records(_read_messages(spark, arguments))
    )


def _compact_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Compact each table's log into its snapshot. Ingest and queries can run concurrently."""
    ServingTables(spark, arguments.target).compact()


def _compact_indexes(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the page indexes by sorting appended entries into their buckets."""
    for column in DOMAIN_PAGES.lookup_columns:
        PageIndex(spark, arguments.target, column).compact()


def _list_unused_folders(spark: SparkSession, arguments: Namespace) -> None:
    """Print the directories of superseded table versions, which new readers no longer use.

    Nothing is deleted. Remove these directories once no running query can still be reading them.
    """
    for path in arguments.tables:
        for version_dir in VersionedTable(
            spark, path, struct_of()
        ).superseded_folders():
            print(version_dir)


def _table(spark: SparkSession, arguments: Namespace) -> KeyedTable:
    return KeyedTable(
        spark, arguments.target, SERVING_LAYOUTS[arguments.table], arguments.by_offset
    )


def _read_messages(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return open_topic(arguments.source, dict(arguments.source_options)).read(spark)


def _add_table_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--target", required=True, help="the data folder that holds the tables"
    )
    parser.set_defaults(by_offset=False)
    return parser


def _add_source_topic_arguments(parser: ArgumentParser, topic: str) -> ArgumentParser:
    parser.add_argument("--source", required=True, help=f"the {topic} topic: {TOPIC}")
    parser.add_argument(
        "--by-offset",
        action="store_true",
        help="order messages by offset alone, as the ingest command does",
    )
    add_spark_options(parser, "source", "minPartitions=1000")
    return parser
