"""Table maintenance jobs: log compaction, single-day backfill and recovery of missed writes."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.decoding.records import load_records
from pagetide.functions.periods import DAY_COLUMN
from pagetide.functions.times import as_utc
from pagetide.operators.skew import salted_join
from pagetide.session import run_concurrently
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import join_path, materialize, create_scratch_folder
from pagetide.sources.keyed import KeyedTable
from pagetide.sources.serving import (
    CREATED_PAGES,
    DOMAIN_PAGES,
    FOR_USER,
    SERVING_LAYOUTS,
    union_serving_tables,
)
from pagetide.sources.versioned import VersionedTable


def compact_page_log(
    spark: SparkSession,
    data_dir: str,
    before: datetime = defaults.COMPACT_BEFORE,
    target: str | None = None,
) -> DataFrame:
    """Log the topic's page writes, compact those older than ``before``, and return the merged snapshot and log.

    ``origin`` indicates which of the two each row comes from, and is the only column that depends on the cutoff.
    """
    table = KeyedTable(
        spark, target or create_scratch_folder(spark, "page-log"), DOMAIN_PAGES
    )
    table.upsert(load_records(spark, data_dir, DOMAIN_PAGES.columns))
    table.compact(keep_in_log=F.col("msg_time") >= as_utc(before))
    return table.read_detailed().select(*DOMAIN_PAGES.columns, "msg_time", "origin")


def backfill_one_day(
    spark: SparkSession,
    data_dir: str,
    day: date = defaults.REPAIR_DAY,
    target: str | None = None,
) -> DataFrame:
    """Backfill one day of ``created_pages`` from the topic, and return the table's row counts before and after.

    The backfill runs on a day-partitioned copy under ``target``, which is created on the first run.
    """
    stored_pages = load_table(spark, data_dir, "created_pages")
    table = KeyedTable(
        spark, target or create_scratch_folder(spark, "backfill"), CREATED_PAGES
    )
    if not table.files.exists():
        table.load(stored_pages)
    before = table.read_detailed().withColumn("is_repaired", F.lit(False))
    table.repair_day(day, load_records(spark, data_dir, CREATED_PAGES.columns))
    after = table.read_detailed().withColumn("is_repaired", F.lit(True))

    is_repaired = F.col("is_repaired")
    return (
        before.unionByName(after)
        .groupBy(DAY_COLUMN, "domain")
        .agg(
            F.count_if(~is_repaired).alias("rows_before"),
            F.count_if(is_repaired).alias("rows_after"),
            F.count_if(is_repaired & F.col("user_is_bot")).alias("bot_rows_after"),
        )
    )


def find_missing_rows(
    created_pages: DataFrame, for_user: DataFrame, domain_pages: DataFrame
) -> DataFrame:
    """Return the rows missing from each serving table, inferred from the other two. Unrecoverable values are null."""
    timestamped_pages = domain_pages.dropna(subset="created_at")
    join_keys = ["page_id", "created_at"]
    missing_creations = timestamped_pages.join(
        created_pages, CREATED_PAGES.match_key, "left_anti"
    ).select(CREATED_PAGES.key.names)

    unmatched_pages = timestamped_pages.dropna(subset="user_id").join(
        for_user, FOR_USER.match_key, "left_anti"
    )
    missing_user_rows = unmatched_pages.groupBy(*FOR_USER.match_key).agg(
        F.min_by("page_title", "domain").alias("page_title")
    )

    missing_pages = created_pages.join(
        domain_pages, DOMAIN_PAGES.match_key, "left_anti"
    ).groupBy(*DOMAIN_PAGES.match_key)
    missing_pages = materialize(
        missing_pages.agg(F.max("created_at").alias("created_at")), "lost-pages"
    )
    # for_user has no domain column, so it identifies a page's creator only when exactly one row matches.
    candidates = salted_join(
        for_user, missing_pages.select(join_keys).distinct(), join_keys
    ).groupBy(*join_keys)
    creators = candidates.agg(
        *[
            F.when(F.count("*") == 1, F.max(name)).alias(name)
            for name in ("user_id", "page_title")
        ]
    )
    return union_serving_tables(
        {
            CREATED_PAGES.name: missing_creations.withColumn(
                "user_is_bot", F.lit(None).cast("boolean")
            ),
            FOR_USER.name: missing_user_rows.withColumn(
                "user_text", F.lit(None).cast("string")
            ),
            DOMAIN_PAGES.name: salted_join(missing_pages, creators, join_keys, "left"),
        }
    )


def repair_serving_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore each serving table's missing rows from the other two tables, and return the restored rows.

    Writes the three repaired tables to ``target``, plus a ``restored_rows`` table that distinguishes restored rows
    from ingested ones. Any message ingested later overwrites the restored row with the same key.
    """
    target = target or create_scratch_folder(spark, "repaired")
    tables = {
        name: load_table(spark, data_dir, name).drop(DAY_COLUMN)
        for name in SERVING_LAYOUTS
    }
    missing_rows = find_missing_rows(**tables)
    restored_table = VersionedTable(
        spark, join_path(target, "restored_rows"), missing_rows.schema
    )
    restored_table.replace(missing_rows)

    def write_repaired_table(name: str) -> None:
        restored_rows = (
            restored_table.read()
            .filter(F.col("table_name") == name)
            .select(tables[name].columns)
        )
        KeyedTable(spark, target, SERVING_LAYOUTS[name]).load(
            tables[name].union(restored_rows)
        )

    run_concurrently(spark, *[partial(write_repaired_table, name) for name in tables])
    return restored_table.read()
