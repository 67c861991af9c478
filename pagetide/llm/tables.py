"""Read corpus tables and sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.batches import limit_arrow_batch_size
from pagetide.sources.data_folder import table_path

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``conversations`` table.

    Rows are large, so this also limits the session's Arrow batch size; see :func:`limit_arrow_batch_size`.
    """
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(spark, data_dir, table_name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set for classifier evaluation. False for a null id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from ``labels``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label_col).alias("label")
    )


def sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` documents for each ``label`` (0 and 1), deterministically by id hash.

    Other labels, null ids and ids with conflicting labels are excluded. For duplicate ids, the minimum row is kept.
    """
    label = F.col("label")
    mean_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    negatives, positives = (
        matched_labels.filter(label == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for value in (0, 1)
    )
    sampled = docs.join(F.broadcast(negatives.union(positives)), "doc_id")
    deduplicated = sampled.groupBy("doc_id", "label").agg(
        F.min(F.struct(*docs.columns)).alias("row")
    )
    return deduplicated.select("row.*", label.cast("int"))
