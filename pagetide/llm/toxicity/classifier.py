"""Document-level toxicity scoring, trained on labelled sentences.

A sentence's toxicity is the maximum over its spans, so the SVM is trained with multiple-instance learning (Andrews,
Tsochantaridis and Hofmann, 2002): every span of a clean sentence must lie below the margin, and one span of each
toxic sentence above it. Positive span margins are summed over a document, so one clear insult or several borderline
words are enough to reject it, while a single word that only resembles an insult may not be.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import map_slices
from pagetide.llm.columns import sanitize_text
from pagetide.llm.linear import sigmoid
from pagetide.llm.tables import sample_per_class
from pagetide.llm.toxicity.kernel import KernelMachine, SubsequenceKernel
from pagetide.llm.toxicity.spans import (
    Spans,
    attribute_toxicity,
    generate_split_variants,
)

THRESHOLD = 0.5

_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "label": pa.int32()})
_SENTENCE_END = r"[.!?]\s+|\n"
_MIN_ATTRIBUTION = 0.15
# Among words that always co-occur, treat the longest as the insult.
_TIE_BREAK_PER_LETTER = 1e-6
# Maps the SVM margin boundaries to scores of about 0.05 and 0.95.
_LOG_ODDS_PER_MARGIN = 3.0
# Candidate limits on the evidence in a clean text. All are below 1, the margin of a single clear insult.
_EVIDENCE_OFFSETS = np.linspace(0, 0.75, 7)
_FOLDS = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training runs in a single task, on a sample bounded by the first two settings."""

    texts_per_class: int = 2000
    # Longer texts are excluded from training because their labels are hard to attribute to a sentence.
    max_text_bytes: int = 20_000
    landmarks: int = 400
    rounds: int = 4
    # Per-round limit on both the toxic spans used and the clean spans added to those from earlier rounds.
    spans_per_round: int = 300
    # Augmented copies of each toxic span with one letter inserted, to make the SVM robust to insertions.
    misspellings: int = 4
    cost: float = 10.0
    kernel: SubsequenceKernel = field(default_factory=SubsequenceKernel)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer. If either class is missing from the training data, ``machine`` is None and every score is 0."""

    machine: KernelMachine | None
    # A text is toxic when the sum of its positive margins reaches this offset.
    allowance: float = 0.0
    # Word pairs that are merged before scoring because they spell an insult split by a space.
    broken: tuple[str, ...] = ()

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1; ``THRESHOLD`` or above is toxic. Nulls and texts without letters score 0."""
        if self.machine is None:
            return F.lit(0.0)

        def score_batch(texts: pa.Array) -> pa.Array:
            margins = _compute_evidence(self, texts) - self.allowance
            return pa.array(sigmoid(_LOG_ODDS_PER_MARGIN * margins).round(9))

        return map_slices(sanitize_text(text), score_batch, "double")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows whose ``text`` is toxic, without a shuffle. Other rows, including duplicates, are unchanged."""
    return docs.filter(model.score(F.col("text")) < THRESHOLD)


def train_on_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on document-level ``labels`` (``doc_id``, ``label``) by first propagating them to sentences."""
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    sampled = sample_per_class(texts, labels, config.texts_per_class)
    train_df = sampled.filter(F.octet_length("text") <= config.max_text_bytes)
    single_partition_df = (
        train_df.repartition(1)
        .sortWithinPartitions("doc_id")
        .select(_EXAMPLE_SCHEMA.names)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(
            (batch.cast(_EXAMPLE_SCHEMA) for batch in batches), _EXAMPLE_SCHEMA
        )
        examples = table["text"].combine_chunks()
        is_toxic = table["label"].to_numpy() == 1
        model = _fit_to_texts(examples, is_toxic, config)
        if svm := model.machine:
            evidence_offset = select_evidence_offset(
                _out_of_fold_evidence(examples, is_toxic, config), is_toxic
            )
            svm_params = [
                svm.landmarks.to_pylist(),
                svm.coefficients.tolist(),
                svm.bias,
            ]
            yield pa.record_batch(
                {"fitted": [json.dumps([*svm_params, evidence_offset, model.broken])]}
            )

    model_rows = single_partition_df.mapInArrow(
        fit_partition, "fitted string"
    ).collect()
    if not model_rows:
        return ToxicityModel(None)
    landmarks, coefficients, bias, evidence_offset, split_variants = json.loads(
        model_rows[0].fitted
    )
    svm = KernelMachine(
        config.kernel, pa.array(landmarks), np.array(coefficients), bias
    )
    return ToxicityModel(svm, evidence_offset, tuple(split_variants))


def select_evidence_offset(evidence: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the smallest offset that minimizes classification errors; 0 unless there are false positives."""
    errors = ((evidence >= _EVIDENCE_OFFSETS[:, None]) != is_toxic).sum(axis=1)
    return float(_EVIDENCE_OFFSETS[errors.argmin()])


def label_sentences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Propagate text labels to sentences. From toxic texts, keep only the sentences the toxicity is attributed to."""
    sentence_lists = pc.split_pattern_regex(texts, _SENTENCE_END)
    sentences = sentence_lists.values
    text_ids = pc.list_parent_indices(sentence_lists).to_numpy()
    spans = Spans.of(sentences)
    attributions = attribute_toxicity(
        Spans(spans.distinct, spans.index, text_ids[spans.owner]), is_toxic
    )
    is_usable = ~is_toxic[text_ids] | (
        spans.highest(attributions, len(sentences)) >= _MIN_ATTRIBUTION
    )
    return sentences.filter(is_usable), is_toxic[text_ids][is_usable]


def train_on_sentences(
    sentences: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the SVM in rounds, each selecting the top-scoring span of every toxic sentence and mining hard negatives."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(None)
    rng = np.random.default_rng(0)
    spans = Spans.of(sentences)
    in_toxic = is_toxic[spans.owner]
    clean_counts = np.bincount(spans.index[~in_toxic], minlength=len(spans.distinct))
    # Before the first fit, score each span by the smoothed ratio of its toxic to clean occurrences.
    span_scores = np.bincount(spans.index[in_toxic], minlength=len(spans.distinct)) / (
        clean_counts + 0.5
    )
    span_scores += _TIE_BREAK_PER_LETTER * pc.utf8_length(spans.distinct).to_numpy()
    clean_ids = _top_k_indices(
        clean_counts, np.flatnonzero(clean_counts), config.spans_per_round
    )
    svm, insults = None, []
    for _ in range(config.rounds):
        is_top_span = in_toxic & (
            span_scores[spans.index]
            == spans.highest(span_scores, len(sentences))[spans.owner]
        )
        top_span_counts = np.bincount(
            spans.index[is_top_span], minlength=len(spans.distinct)
        )
        toxic_ids = _top_k_indices(
            top_span_counts,
            np.flatnonzero(top_span_counts > clean_counts),
            config.spans_per_round,
        )
        if not len(toxic_ids):
            break
        unused_clean_ids = np.setdiff1d(np.flatnonzero(clean_counts), clean_ids)
        clean_ids = np.append(
            clean_ids,
            _top_k_indices(span_scores, unused_clean_ids, config.spans_per_round),
        )
        # Sort the hardest negatives first so that they are selected as landmarks.
        clean_ids = _top_k_indices(span_scores, clean_ids, len(clean_ids))

        insults = spans.distinct.take(toxic_ids).to_pylist()
        misspellings = [
            _misspell(insult, rng)
            for _ in range(config.misspellings)
            for insult in insults
        ]
        positives = pa.array(insults + misspellings)
        negatives = spans.distinct.take(clean_ids)
        landmarks = pa.concat_arrays([positives[: config.landmarks // 2], negatives])[
            : config.landmarks
        ]
        insult_weights = np.log2(1 + top_span_counts[toxic_ids])
        misspelling_weights = np.tile(insult_weights, config.misspellings) / max(
            config.misspellings, 1
        )
        costs = config.cost * np.concatenate(
            [insult_weights, misspelling_weights, np.log2(1 + clean_counts[clean_ids])]
        )
        labels = np.repeat([1, 0], [len(positives), len(negatives)])
        svm = KernelMachine.fit(
            config.kernel,
            landmarks,
            pa.concat_arrays([positives, negatives]),
            labels,
            costs,
        )
        span_scores = _span_margins(svm, spans)
    return ToxicityModel(
        svm,
        broken=generate_split_variants(
            insults, spans.distinct.filter(clean_counts > 0)
        ),
    )


def _fit_to_texts(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(None)
    return train_on_sentences(*label_sentences(texts, is_toxic), config)


def _out_of_fold_evidence(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute the toxicity evidence for each training text using a model fitted on the other folds."""
    evidence = np.full(len(texts), -np.inf)
    for fold in range(min(_FOLDS, len(texts))):
        is_validation = np.arange(len(texts)) % _FOLDS == fold
        model = _fit_to_texts(
            texts.filter(~is_validation), is_toxic[~is_validation], config
        )
        if model.machine:
            evidence[is_validation] = _compute_evidence(
                model, texts.filter(is_validation)
            )
    return evidence


def _compute_evidence(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return the sum of each text's positive span margins, or its maximum margin if none is positive."""
    spans = Spans.of(texts, model.broken)
    margins = _span_margins(model.machine, spans)
    is_positive = (margins > 0)[spans.index]
    margin_sums = np.bincount(
        spans.owner[is_positive], margins[spans.index[is_positive]], len(texts)
    )
    return np.where(margin_sums > 0, margin_sums, spans.highest(margins, len(texts)))


def _span_margins(svm: KernelMachine, spans: Spans) -> np.ndarray:
    return np.where(
        pc.binary_length(spans.distinct).to_numpy() > 0,
        svm.margins(spans.distinct),
        -np.inf,
    )


def _top_k_indices(scores: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _misspell(word: str, rng: np.random.Generator) -> str:
    position = rng.integers(1, max(len(word), 2))
    return word[:position] + chr(rng.integers(ord("a"), ord("z") + 1)) + word[position:]
