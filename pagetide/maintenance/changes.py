"""Change data capture (CDC) for the current pages table: classify upserts as inserts or updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.decoding.records import load_records
from pagetide.operators.ordered import add_window_columns
from pagetide.operators.skew import HotKeys
from pagetide.schemas import MESSAGE_METADATA_SCHEMA
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import materialize
from pagetide.sources.serving import DOMAIN_PAGES


def compute_page_changes(stored_pages: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per record that changes its page, with the ``old_`` and ``new_`` values.

    A page's stored row has no message metadata, so it sorts before the page's writes and each write can be
    compared with the previous row. Pages with no writes are filtered out before the sort.
    """
    key_cols = DOMAIN_PAGES.match_key
    value_cols = DOMAIN_PAGES.values.names
    writes = materialize(DOMAIN_PAGES.writes(records), "page-writes")
    affected_pages = stored_pages.select(DOMAIN_PAGES.columns).join(
        writes.select(key_cols).distinct(), key_cols, "left_semi"
    )
    versions = writes.unionByName(affected_pages, allowMissingColumns=True)
    history = add_window_columns(
        versions,
        key_cols,
        MESSAGE_METADATA_SCHEMA.names,
        carry=value_cols,
        hot=HotKeys.of(writes, key_cols),
    )

    old_values = {name: F.col("previous")[name] for name in value_cols}
    has_changed = F.struct(
        *[value.alias(name) for name, value in old_values.items()]
    ) != F.struct(*value_cols)
    change_type = F.when(F.col("previous").isNull(), "insert").when(
        has_changed, "update"
    )
    return history.select(
        "msg_partition",
        "msg_offset",
        *DOMAIN_PAGES.key.names,
        change_type.alias("change_type"),
        *[value.alias(f"old_{name}") for name, value in old_values.items()],
        *[F.col(name).alias(f"new_{name}") for name in value_cols],
    ).dropna(subset=["msg_offset", "change_type"])


def page_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that the processed topic makes to the current pages table."""
    stored_pages = load_table(spark, data_dir, "domain_pages")
    return compute_page_changes(
        stored_pages, load_records(spark, data_dir, DOMAIN_PAGES.columns)
    )
