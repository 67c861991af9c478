"""The three serving tables, and the quarantine table for rejected records.

Each record is denormalized into three tables, keyed for different query patterns, so reports need no joins.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pagetide.schemas import BINARY, BOOLEAN, INT, LONG, STRING, TIMESTAMP, struct_of
from pagetide.session import cached, run_concurrently
from pagetide.sources.folders import materialize
from pagetide.sources.keyed import KeyedTable, TableLayout

CREATED_PAGES = TableLayout(
    "created_pages",
    key=struct_of(domain=STRING, page_id=STRING, created_at=TIMESTAMP),
    values=struct_of(user_is_bot=BOOLEAN),
    by_day=True,
    most_varied="page_id",
)
FOR_USER = TableLayout(
    "for_user",
    key=struct_of(user_id=STRING, page_id=STRING, created_at=TIMESTAMP),
    values=struct_of(user_text=STRING, page_title=STRING),
    by_day=True,
    most_varied="page_id",
)
DOMAIN_PAGES = TableLayout(
    "domain_pages",
    key=struct_of(domain=STRING, page_id=STRING),
    values=struct_of(user_id=STRING, page_title=STRING, created_at=TIMESTAMP),
    lookup_columns=("user_id", "page_id"),
    most_varied="page_id",
)
SERVING_LAYOUTS = {
    layout.name: layout for layout in (CREATED_PAGES, FOR_USER, DOMAIN_PAGES)
}

REJECTED_RECORDS = TableLayout(
    "rejected_records",
    key=struct_of(msg_partition=INT, msg_offset=LONG, table_name=STRING),
    values=struct_of(
        reason=STRING, missing_columns=ArrayType(STRING), msg_value=BINARY
    ),
    order=struct_of(msg_time=TIMESTAMP),
    most_varied="msg_offset",
)


class ServingTables:
    """The serving tables under ``root``: all three, or only those in ``names``. See ``KeyedTable`` for ``by_offset``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        names: Sequence[str] = tuple(SERVING_LAYOUTS),
        by_offset: bool = False,
    ):
        self.spark = spark
        self.tables = {
            name: KeyedTable(spark, root, SERVING_LAYOUTS[name], by_offset)
            for name in names
        }
        self.rejected = KeyedTable(spark, root, REJECTED_RECORDS)

    def __getitem__(self, name: str) -> KeyedTable:
        return self.tables[name]

    def create_if_absent(self) -> None:
        """Create any missing tables as empty tables."""
        for table in [*self.tables.values(), self.rejected]:
            table.create_if_absent()

    def upsert(self, df: DataFrame) -> None:
        """Upsert a batch into every table, decoding it only once. Fails if any write fails, and is safe to retry."""
        with cached(self._without_needless_bytes(df)) as batch_df:
            tasks = [partial(table.upsert, batch_df) for table in self.tables.values()]
            run_concurrently(self.spark, partial(self.quarantine, batch_df), *tasks)

    def rebuild(
        self, df: DataFrame, base_dfs: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Overwrite every table with ``df``, upserted onto the table's entry in ``base_dfs`` if it has one.

        The records are decoded once and materialized in scratch space. No table is committed until all are staged.
        """
        decoded_df, base_dfs = (
            materialize(self._without_needless_bytes(df), "records"),
            base_dfs or {},
        )
        tasks = [
            partial(table.prepare_rebuild, decoded_df, base_dfs.get(name))
            for name, table in self.tables.items()
        ]
        _, *commit_fns = run_concurrently(
            self.spark, partial(self.quarantine, decoded_df), *tasks
        )
        for commit in commit_fns:
            commit()

    def compact(self) -> None:
        """Merge each table's log into its snapshot."""
        run_concurrently(
            self.spark,
            *[table.compact for table in [*self.tables.values(), self.rejected]]
        )

    def compact_if_fragmented(self, append_threshold: int | None = None) -> None:
        """Compact the tables whose logs have reached the append threshold."""
        tables = [*self.tables.values(), self.rejected]
        run_concurrently(
            self.spark,
            *[
                partial(table.compact_if_fragmented, append_threshold)
                for table in tables
            ]
        )

    def quarantine(self, df: DataFrame) -> None:
        """Quarantine rejected records, storing the reason and the missing key columns per message and table."""
        key_checks = [
            F.struct(
                F.lit(name).alias("table_name"),
                _null_key_columns(table.layout).alias("missing_columns"),
            )
            for name, table in self.tables.items()
        ]
        reason = F.when(F.col("is_object"), "null_key").otherwise("malformed")
        rejected_df = df.filter(self._is_rejected_anywhere)
        checked_df = rejected_df.select(
            "*", reason.alias("reason"), F.inline(F.array(*key_checks))
        )
        self.rejected.upsert(checked_df.filter(F.size("missing_columns") > 0))

    def read_all(self) -> DataFrame:
        """Return the union of all tables, tagged with ``table_name``. Missing columns are filled with nulls."""
        return union_serving_tables(
            {name: table.read() for name, table in self.tables.items()}
        )

    @property
    def _is_rejected_anywhere(self) -> Column:
        key_cols = {
            name for table in self.tables.values() for name in table.layout.key.names
        }
        return reduce(or_, [F.col(name).isNull() for name in sorted(key_cols)])

    def _without_needless_bytes(self, df: DataFrame) -> DataFrame:
        """Null out ``msg_value`` for valid records, since only the quarantine table needs the raw payload."""
        return df.withColumn(
            "msg_value", F.when(self._is_rejected_anywhere, F.col("msg_value"))
        )


def union_serving_tables(
    tables: Mapping[str, DataFrame], *extra_cols: str
) -> DataFrame:
    """Union the serving tables, tagging each row with ``table_name``. Missing columns are filled with nulls."""
    tagged_dfs = [
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    ).select(
        "table_name",
        "domain",
        "page_id",
        "user_id",
        "created_at",
        "user_is_bot",
        "user_text",
        "page_title",
        *extra_cols
    )


def _null_key_columns(layout: TableLayout) -> Column:
    return F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), name) for name in layout.key.names])
    )
