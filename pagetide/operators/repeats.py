"""Duplicate counting and deduplication for redelivered rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_duplicate_counts(
    rows: DataFrame,
    groups: Sequence[str],
    identity: str,
    order: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Aggregate ``measures`` per group, counting duplicates of earlier rows from any group as ``repeats``.

    A group's duplicate count is its number of rows with a non-null ``identity``, minus the number of
    identities first seen in it. Two grouping sets compute both in one scan, and partial aggregation
    combines any number of duplicates before the shuffle.
    """
    grouping_sets_df = rows.groupingSets(
        [list(groups), [identity]], *groups, identity
    ).agg(
        (F.grouping(identity) == 1).alias("is_group"),
        F.min_by(F.struct(*groups), F.struct(*order)).alias("home"),
        F.count(identity).alias("identified"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    is_group = F.col("is_group")
    id_count = F.col("identified")
    return grouping_sets_df.groupBy(
        *[F.col("home")[name].alias(name) for name in groups]
    ).agg(
        *[F.max(F.when(is_group, F.col(name))).alias(name) for name in measures],
        F.sum(F.when(is_group, id_count).otherwise(-F.least(id_count, F.lit(1)))).alias(
            "repeats"
        ),
    )


def deduplicate_within_batches(stream: DataFrame, time: str | None = None) -> DataFrame:
    """Deduplicate each Arrow batch without a shuffle. For rows differing only in ``time``, keep the latest.

    Streaming deduplication shuffles every row, so without this a burst of duplicates would all reach one task.
    """
    dedup_keys = [name for name in stream.columns if name != time]
    aggregations = [(time, "max")] if time else []

    def deduplicate_batches(batches):
        for batch in batches:
            deduplicated = (
                pa.Table.from_batches([batch])
                .group_by(dedup_keys, use_threads=False)
                .aggregate(aggregations)
            )
            renamed = deduplicated.rename_columns(
                {f"{name}_{agg_func}": name for name, agg_func in aggregations}
            )
            yield from renamed.select(batch.schema.names).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
