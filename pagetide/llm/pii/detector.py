"""Detect and redact PII by classifying candidate spans with boosted trees and calibrated thresholds.

Detection is a single row-level expression. It needs no shuffle and runs no Python on the executors.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.columns import (
    evaluate_once,
    complex_literal,
    prefix_scan,
    sanitize_text,
)
from pagetide.llm.linear import fit_calibration, sigmoid
from pagetide.llm.pii.boosting import BoostedTrees
from pagetide.llm.pii.candidates import KINDS, extract_span_features, propose
from pagetide.llm.pii.examples import generate_synthetic_examples

_SPAN_FIELDS = ["kind", "start", "end", "byte_start", "byte_end", "base"]
# One in N texts is held out from tree training and used for calibration.
_CALIBRATION_SHARE = 4
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """A PII classifier made up of boosted trees, Platt scaling parameters and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def find(self, text: Column) -> Column:
        """Return all PII spans in a text, sorted by position. A null or empty text has no spans.

        Each span has ``kind``, ``start`` and ``end`` in code points, ``byte_start`` and ``byte_end`` (ends exclusive),
        ``base`` and ``probability``. Valid matches of the base patterns are always included, with probability 1. Any
        other span must meet the threshold for its kind, and is dropped if it is contained in a longer span or in an
        equally long span with a higher probability.
        """
        thresholds = complex_literal(self.thresholds, "map<string, double>")

        def score_span(span: Column) -> Column:
            log_odds = (
                self.slope * self.trees.margin(extract_span_features(span))
                + self.intercept
            )
            probability = F.when(span["base"], 1.0).otherwise(
                1 / (1 + F.exp(-log_odds))
            )
            return F.struct(
                *[span[name].alias(name) for name in _SPAN_FIELDS],
                probability.alias("probability"),
            )

        def add_sort_key(span: Column) -> Column:
            return F.struct(
                span["start"],
                -span["end"],
                ~span["base"],
                -span["probability"],
                span.alias("span"),
            )

        def drop_nested_spans(spans: Column) -> Column:
            return evaluate_once(
                _preceding_max_ends(spans),
                lambda max_ends: F.filter(
                    spans, lambda s, i: s["base"] | (s["byte_end"] > max_ends[i])
                ),
            )

        candidates = F.transform(
            evaluate_once(sanitize_text(text), propose), score_span
        )
        accepted = F.filter(
            candidates,
            lambda span: span["base"]
            | (span["probability"] >= thresholds[span["kind"]]),
        )
        return evaluate_once(
            F.sort_array(F.transform(accepted, add_sort_key))["span"], drop_nested_spans
        )

    def redact(self, text: Column) -> Column:
        """Replace each PII span, or group of overlapping spans, with ``[KIND]``. Nulls are preserved."""

        def replace_spans(data: Column, spans: Column, max_ends: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return F.substring(data, start + 1, end - start).cast("string")

            def render_gap_and_tag(span: Column, i: Column) -> Column:
                tag = F.format_string("[%s]", F.upper(span["kind"]))
                return F.when(
                    span["byte_start"] >= max_ends[i],
                    F.concat(slice_text(max_ends[i], span["byte_start"]), tag),
                )

            suffix = slice_text(F.element_at(max_ends, -1), F.length(data))
            return F.concat(
                F.array_join(F.transform(spans, render_gap_and_tag), ""), suffix
            )

        def redact_spans(spans: Column) -> Column:
            data = sanitize_text(text).cast("binary")
            redacted = evaluate_once(
                data,
                lambda data: evaluate_once(
                    _preceding_max_ends(spans),
                    lambda max_ends: replace_spans(data, spans, max_ends),
                ),
            )
            return F.when(F.size(spans) > 0, redacted).otherwise(text)

        return evaluate_once(self.find(text), redact_spans)


def redact_documents(docs_df: DataFrame, detector: PiiDetector) -> DataFrame:
    """Redact the ``text`` column and update ``n_chars``, if present, for rows whose text changed."""
    # Use explode so the redacted text is computed once, however many downstream filters and columns reference it.
    redacted_df = docs_df.select(
        F.struct("*").alias("row"),
        F.explode(F.array(detector.redact(F.col("text")))).alias("redacted"),
    )
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs_df.columns:
        length = F.length("redacted").cast(docs_df.schema["n_chars"].dataType)
        is_unchanged = F.col("redacted").eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return redacted_df.select(row.alias("row")).select("row.*")


@lru_cache(maxsize=1)
def default_detector(spark: SparkSession) -> PiiDetector:
    """Return a detector trained on synthetic sentences. It is corpus-independent, so it is cached for the session."""
    return train_detector(generate_synthetic_examples(spark))


def train_detector(
    annotated_df: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_candidates`` candidates, sampled
    by text hash, are collected to the driver. If the training or calibration split lacks positive or negative
    examples, the detector falls back to the base patterns only.
    """
    text, span = sanitize_text("text"), F.col("span")
    candidates_df = annotated_df.select(
        "spans",
        F.xxhash64(text).alias("lot"),
        F.explode(evaluate_once(text, propose)).alias("span"),
    )

    def matches_candidate(gold: Column) -> Column:
        return (
            (gold["kind"] == span["kind"])
            & (gold["start"] == span["start"])
            & (gold["end"] == span["end"])
        )

    sample_df = (
        candidates_df.filter(~span["base"]).orderBy("lot", "span").limit(max_candidates)
    )
    is_positive = F.exists("spans", matches_candidate).eqNullSafe(True)
    rows = sample_df.select(
        extract_span_features(span),
        is_positive,
        span["kind"],
        F.col("lot") % _CALIBRATION_SHARE == 0,
    ).collect()
    features, labels, kinds, held_out = (
        np.array([row[i] for row in rows]) for i in range(4)
    )
    if len(set(zip(labels, held_out))) < 4:
        return PiiDetector(
            BoostedTrees([], 0), 0.0, 0.0, dict.fromkeys(KINDS, _UNREACHABLE_THRESHOLD)
        )

    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_calibration(margins, labels, np.ones(len(labels)))
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probs[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``min_precision`` on held-out candidates."""
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probs >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return _UNREACHABLE_THRESHOLD


def _preceding_max_ends(spans: Column) -> Column:
    """For spans sorted by position, return the maximum ``byte_end`` before each span, then the overall maximum."""
    return prefix_scan(F.array_prepend(spans["byte_end"], 0), F.greatest)
