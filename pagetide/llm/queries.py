"""Queries that run each corpus operator on a corpus directory and return a compact summary of the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.columns import evaluate_once
from pagetide.llm.packing import pack_documents
from pagetide.llm.pii.candidates import BASE_KINDS, KINDS
from pagetide.llm.pii.detector import default_detector
from pagetide.llm.quality import cotraining
from pagetide.llm.quality.rules import apply_quality_rules
from pagetide.llm.sentence_pieces import build_corpus_codec
from pagetide.llm.simhash.bits import as_hex
from pagetide.llm.simhash.near_duplicates import group_near_duplicates
from pagetide.llm.tables import is_held_out, read_table, read_training_labels
from pagetide.llm.toxicity import classifier as toxicity


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_on_documents(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.select(*_prediction_columns(toxicity.THRESHOLD))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's combined and per-view quality scores from a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = cotraining.score_documents(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    meets_threshold = (F.col("score") >= cotraining.THRESHOLD).alias("kept")
    return scored.select(
        *_prediction_columns(cotraining.THRESHOLD),
        meets_threshold,
        "content_score",
        "metadata_score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules for its language and source."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the base spans, without exposing PII values."""
    spans = default_detector(spark).find(F.col("text"))
    detections = read_table(spark, data_dir, "documents").select(
        "doc_id", F.explode(F.array(spans)).alias("found")
    )
    base_spans = F.filter("found", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("found")).alias("spans"),
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenized = docs.select(
        "doc_id", build_corpus_codec(docs).round_trip(F.col("text")).alias("coded")
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(_to_comma_separated_bytes(F.col("coded.ids")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, replacing its ids with a checksum."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _prediction_columns(threshold: float) -> list[Column]:
    doc_id, score = F.col("doc_id"), F.col("score")
    return [
        doc_id,
        is_held_out(doc_id).alias("held_out"),
        score,
        (score >= threshold).cast("int").alias("predicted"),
    ]


def _to_comma_separated_bytes(numbers: Column) -> Column:
    """Serialize an array as JSON bytes without brackets. Avoids the per-element strings of a cast and array join."""
    return evaluate_once(
        F.to_json(numbers).cast("binary"),
        lambda json_bytes: F.substring(json_bytes, 2, F.length(json_bytes) - 2),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted in ``KINDS`` order and then by position."""

    def to_sortable_entry(span: Column) -> Column:
        text = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            F.array_position(F.lit(KINDS), span["kind"]),
            span["start"],
            span["end"],
            text.alias("text"),
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
    )
