"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.session import get_shuffle_parallelism

# Keys with at most this many rows are not worth splitting.
MIN_HOT_ROWS_SETTING = "spark.pagetide.minHotRows"
_MIN_HOT_ROWS = 50_000

_BUCKETS_PER_TASK = 32
_PIECES_PER_TASK = 4
_MAX_TASKS = 8192


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets that hold more than one task's share of the rows.

    ``pieces`` maps each hot bucket to its number of splits. Counting buckets rather than keys keeps
    the shuffle minimal and the result size bounded. The few regular keys that share a bucket with a
    hot key are also split, which is harmless.
    """

    bucket: Column
    pieces: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in ``df``. Triggers a Spark job over the key columns."""
        spark = df.sparkSession
        num_tasks = min(get_shuffle_parallelism(spark), _MAX_TASKS)
        bucket = F.pmod(F.xxhash64(*keys), F.lit(num_tasks * _BUCKETS_PER_TASK)).cast(
            "int"
        )
        bucket_sizes = dict(df.groupBy(bucket).count().collect())
        threshold = max(
            sum(bucket_sizes.values()) / num_tasks,
            int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))),
        )
        return cls(
            bucket,
            {
                b: math.ceil(_PIECES_PER_TASK * n / threshold)
                for b, n in bucket_sizes.items()
                if n > threshold
            },
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key falls in a hot bucket."""
        return self.bucket.isin(list(self.pieces))

    @property
    def piece_count(self) -> Column:
        """The number of splits for a row's key; 1 for a regular key."""
        splits_by_bucket = F.map_from_arrays(
            F.lit(list(self.pieces)), F.lit(list(self.pieces.values()))
        )
        return F.coalesce(F.try_element_at(splits_by_bucket, self.bucket), F.lit(1))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``df``.

    Each hot key's rows are distributed across several tasks, and only that key's lookup rows are
    replicated to each. Without hot keys this is a plain join. Spark decides whether ``lookup_df`` is
    small enough to broadcast. The join keys must have the same types on both sides. When joining the
    same DataFrame repeatedly, pass ``hot`` to avoid detecting its hot keys each time.
    """
    if hot is None:
        hot = HotKeys.of(df, keys)
    if not hot:
        return df.join(lookup_df, list(keys), how)
    # Hashing the partition id spreads even identical rows and, unlike a random salt, is stable across retries.
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    salted_df = df.withColumn("salt", F.pmod(row_hash, hot.piece_count).cast("int"))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), hot.piece_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join on ``keys``, keeping the key columns from ``left``."""
    right_aliases = {key: f"right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
