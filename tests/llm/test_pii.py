"""Tests for PII detection: base patterns against reference regexes, and the trained detector on unseen sentences.

All addresses, numbers and credentials in this file are synthetic.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm.pii.boosting import BoostedTrees
from pagetide.llm.pii.detector import default_detector, redact_documents, train_detector
from pagetide.llm.pii.examples import generate_synthetic_examples
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_from_texts

CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def test_base_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "1.2.3.4",
        "+1 (555) 010-",
        "255",
        "0256",
        "007",
        "😀",
        "é",
        *"@._%+- (a1\n",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    texts += [None, "", "a@b.c_d@e.f", "é a@b.c" * 3000]
    spans_df = make_documents_from_texts(spark, texts).select(
        "doc_id", F.inline(detector.find(F.col("text")))
    )
    assert_same_rows(
        spans_df.filter("base").select("doc_id", "kind", "start", "end"),
        [
            (n, *span)
            for n, text in enumerate(texts)
            for span in brute_force.find_base_pii_spans(text)
        ],
    )


def test_long_repetitive_input_does_not_cause_stack_overflow(spark, detector):
    texts = ["a@b" + ".c" * 50_000, "9" * 200_000, "a" * 200_000 + "@", "1 " * 10_000]
    spans_df = make_documents_from_texts(spark, texts).select(
        "doc_id", F.inline(detector.find(F.col("text")))
    )
    assert_same_rows(
        spans_df.filter("base").select("doc_id", "kind", "start", "end"),
        [(0, "email", 0, len(texts[0]))],
    )


def test_spark_tree_margins_match_fitted_model(spark):
    features = np.random.default_rng(0).integers(0, 6, (300, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = BoostedTrees.fit(features, labels, rounds=10, depth=3)
    df = spark.createDataFrame(
        list(enumerate(features.tolist())), "n int, features array<int>"
    )
    margins = np.array(
        [
            margin
            for _, margin in sorted(
                collect_rows(df.select("n", trees.margin(F.col("features"))))
            )
        ]
    )
    assert (
        margins == pytest.approx(trees.margins(features))
        and ((margins > 0) == labels).all()
    )


def test_detector_has_high_precision_and_recall_on_unseen_sentences(spark, detector):
    examples_df = generate_synthetic_examples(spark, count=600, seed=1)
    rows = collect_rows(examples_df.select("spans", detector.find(F.col("text"))))
    true_spans = {(n, *span) for n, (spans, _) in enumerate(rows) for span in spans}
    predicted_spans = {
        (n, *span[:3]) for n, (_, spans) in enumerate(rows) for span in spans
    }
    assert len(true_spans & predicted_spans) >= 0.92 * max(
        len(true_spans), len(predicted_spans)
    )


def test_redacts_based_on_format_and_context(spark, detector):
    token = "0cab398dc11d1a2a11dc6572c8df8bd228c864f3"
    expected = {
        "é 😀 ada@example.org, 10.0.0.1.": "é 😀 [EMAIL], [IP].",
        "write to ada [at] example [dot] org": "write to [EMAIL]",
        f"+1 (255) 555-0113 {CARD_NUMBER}": "[PHONE] [CARD]",
        "call me on 2555550113 today": "call me on [PHONE] today",
        f'token = "{token}"': 'token = "[SECRET]"',
        f"{CARD_NUMBER}@10.0.0.1": "[EMAIL]",
        **{
            text: text
            for text in [
                "order 2555550113",
                f"commit {token}",
                "on 2024-05-17 at 12:30:05",
                "Version 2.0.",
            ]
        },
    }
    redacted_df = redact_documents(make_documents_from_texts(spark, expected), detector)
    assert_same_rows(
        redacted_df.select("text", "n_chars"),
        [(text, len(text)) for text in expected.values()],
    )
    assert "Python" not in get_physical_plan(
        redacted_df
    ) and "Exchange" not in get_physical_plan(redacted_df)


def test_edge_case_rows_without_pii_are_unchanged(odd_docs, no_docs, detector):
    redacted_df = redact_documents(odd_docs, detector)
    assert redacted_df.dtypes == odd_docs.dtypes
    assert_same_rows(redacted_df.select(redacted_df.columns[:5]), EDGE_CASE_ROWS)
    assert redact_documents(no_docs, detector).isEmpty()


def test_base_patterns_apply_without_training_examples(spark):
    untrained_detector = train_detector(generate_synthetic_examples(spark, count=0))
    redacted_df = redact_documents(
        make_documents_from_texts(spark, ["a@b.example, phone: 255-555-0113"]),
        untrained_detector,
    )
    assert_same_rows(redacted_df.select("text"), [("[EMAIL], phone: 255-555-0113",)])
