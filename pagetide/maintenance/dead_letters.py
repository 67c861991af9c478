"""Replay raw messages that were dead-lettered only because an id or a flag was a quoted string."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.decoding.events import decode_repaired_records, with_rejection_reason
from pagetide.maintenance.upserts import rebuild_tables
from pagetide.schemas import INT, LONG, RECORD_SCHEMA, TIMESTAMP, struct_of
from pagetide.session import run_concurrently
from pagetide.sources.data_folder import input_topic
from pagetide.sources.folders import join_path, materialize, create_scratch_folder
from pagetide.sources.keyed import KeyedTable, TableLayout
from pagetide.sources.serving import DOMAIN_PAGES, ServingTables
from pagetide.sources.versioned import VersionedTable
from pagetide.streaming.raw_events import DEAD_LETTER_SCHEMA

RECOVERED_RECORDS = TableLayout(
    "recovered_records",
    key=struct_of(msg_partition=INT, msg_offset=LONG),
    values=struct_of(
        **{
            name: RECORD_SCHEMA[name].dataType
            for name in ("domain", "created_at", *RECORD_SCHEMA.names)
        }
    ),
    order=struct_of(msg_time=TIMESTAMP),
    most_varied="msg_offset",
)

_MESSAGE_KEY = RECOVERED_RECORDS.key.names


def replay(
    dead_letters: VersionedTable, tables: ServingTables, recovered: KeyedTable
) -> None:
    """Repair recoverable dead letters, apply them in their original write order, and move them to ``recovered``.

    The dead-letter table is rewritten last, so an interrupted replay is safe to rerun.
    """
    snapshot = dead_letters.pinned()
    records = materialize(
        decode_repaired_records(
            snapshot.read().filter(F.col("reason") == "wrong_type")
        ),
        "mended",
    )
    if not records.isEmpty():
        amend_tasks = [
            partial(table.amend, records) for table in tables.tables.values()
        ]
        run_concurrently(tables.spark, partial(recovered.upsert, records), *amend_tasks)
        snapshot.replace(snapshot.read().join(records, _MESSAGE_KEY, "left_anti"))


def replay_dead_letters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay raw messages with quoted ids or flags into the serving tables, without overwriting newer writes.

    The first run builds the tables and ``dead_letters`` under ``target`` from the unrepaired topic. Returns every
    recovered record with an ``is_current`` flag, which is true if the record is the latest write to its page.
    """
    target = target or create_scratch_folder(spark, "replay")
    tables = ServingTables(spark, target)
    recovered = KeyedTable(spark, target, RECOVERED_RECORDS)
    dead_letters = VersionedTable(
        spark, join_path(target, "dead_letters"), DEAD_LETTER_SCHEMA
    )
    if not dead_letters.exists():
        messages = input_topic(spark, data_dir).read(spark)
        stage_dead_letters = partial(
            dead_letters.prepare_replacement,
            with_rejection_reason(messages).dropna(subset="reason"),
        )
        commit, _ = run_concurrently(
            spark, stage_dead_letters, partial(rebuild_tables, messages, target)
        )
        commit()
    replay(dead_letters, tables, recovered)

    records = recovered.read()
    current_pages = (
        tables[DOMAIN_PAGES.name]
        .read_detailed()
        .join(records, _MESSAGE_KEY, "left_semi")
    )
    flagged = records.join(
        current_pages.select(*_MESSAGE_KEY, F.lit(True).alias("is_current")),
        _MESSAGE_KEY,
        "left",
    )
    return flagged.fillna({"is_current": False})
