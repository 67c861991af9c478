"""Batch builds of the serving tables, from an export plus a topic or from the raw topic alone."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.decoding.events import decode_event_records
from pagetide.decoding.records import load_records
from pagetide.sources.data_folder import input_topic, load_table
from pagetide.sources.folders import create_scratch_folder
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.serving import SERVING_LAYOUTS, ServingTables


def merge_table(
    name: str, existing: DataFrame, records: DataFrame, target: str
) -> KeyedTable:
    """Upsert ``records`` into the existing rows and write the result as serving table ``name`` under ``target``.

    Existing rows are treated as older than any record, and their source is not modified. Records with an
    incomplete key are quarantined. The merge is idempotent.
    """
    tables = ServingTables(existing.sparkSession, target, [name])
    tables.rebuild(records, {name: existing})
    return tables[name]


def rebuild_tables(
    raw_messages: DataFrame, target: str, by_offset: bool = False
) -> ServingTables:
    """Rebuild the three serving tables under ``target`` from the messages of a raw topic."""
    tables = ServingTables(raw_messages.sparkSession, target, by_offset=by_offset)
    tables.rebuild(decode_event_records(raw_messages))
    return tables


def upsert_created_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the processed topic into ``created_pages``. A new creation time for a page inserts a new row."""
    return _merge_topic(spark, data_dir, "created_pages", target)


def upsert_for_user(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the processed topic into ``for_user``, excluding anonymous creations."""
    return _merge_topic(spark, data_dir, "for_user", target)


def upsert_domain_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the processed topic into ``domain_pages``, keeping the last record to arrive for each page."""
    return _merge_topic(spark, data_dir, "domain_pages", target)


def rebuild_tables_from_input(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild all three serving tables from the raw topic, bypassing the processed topic."""
    raw_messages = input_topic(spark, data_dir).read(spark)
    return rebuild_tables(
        raw_messages, target or create_scratch_folder(spark, "tables")
    ).read_all()


def serving_dead_letters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the processed messages that each serving table rejects, and report their missing key columns."""
    tables = ServingTables(spark, target or create_scratch_folder(spark, "rejects"))
    tables.quarantine(
        load_records(spark, data_dir, ["domain", "user_id", "page_id", "created_at"])
    )
    return tables.rejected.read().drop("msg_value")


def _merge_topic(
    spark: SparkSession, data_dir: str, name: str, target: str | None
) -> DataFrame:
    existing = load_table(spark, data_dir, name)
    records = load_records(spark, data_dir, SERVING_LAYOUTS[name].columns)
    return merge_table(
        name, existing, records, target or create_scratch_folder(spark, "merged")
    ).read()
