"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. Classifiers are trained on that
directory's documents and labels, so the models do not depend on which rows earlier stages removed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.packing import pack_documents
from pagetide.llm.pii.detector import default_detector, redact_documents
from pagetide.llm.quality.cotraining import co_train, drop_low_quality
from pagetide.llm.simhash.near_duplicates import drop_near_duplicates
from pagetide.llm.tables import read_table, read_training_labels
from pagetide.llm.toxicity.classifier import drop_toxic, train_on_documents
from pagetide.sources.folders import join_path, create_scratch_folder
from pagetide.sources.journal import (
    has_committed_run,
    get_latest_run_folder,
    new_edition,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    model = co_train(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "quality"),
    )
    return drop_low_quality(docs, model)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any toxic content. Null and empty texts are kept."""
    model = train_on_documents(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "toxic"),
    )
    return drop_toxic(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Texts that are null or have no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null text stays null."""
    return redact_documents(docs, default_detector(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, returning one row per document segment with its token ids and a checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", keep_civil),
    ("simhash_near_dedup", keep_one_of_each),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet under ``target/<stage>`` (a scratch directory by default), which the next stage reads.
    Rerunning with the same target resumes after the last committed stage.
    """
    target = target or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = join_path(target, name)
        if not has_committed_run(spark, stage_dir):
            with new_edition(spark, stage_dir) as run_dir:
                stage(spark, docs, sf_dir).write.parquet(run_dir)
        docs = spark.read.parquet(get_latest_run_folder(spark, stage_dir))
    return docs
