"""Tests for the robust quality rules against NumPy, and for the co-trained classifier on held-out documents."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm.quality.cotraining import (
    CoTrainingConfig,
    co_train,
    drop_low_quality,
    score_documents,
    materialize_views,
)
from pagetide.llm.quality.robust import fit_robust_covariance
from pagetide.llm.quality.rules import apply_quality_rules
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_documents_from_texts,
    prose,
    table,
)


def junk(seed: int) -> str:
    """Generate low-quality text by deliberately corrupting prose in one of three ways."""
    words = prose(seed).split()
    repetitive_text = " ".join(word for word in words[:10] for _ in range(12))
    return [" | ".join(words), "### ".join(words).upper(), repetitive_text][seed % 3]


def test_robust_covariance_fits_inliers_despite_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, -2], [[1, 0.8], [0.8, 1]], 1600)
    points = np.vstack([inliers, rng.normal([5, -6], 0.3, (400, 2))])
    rows = [("mixed", point) for point in points.tolist()] + [
        ("equal", [3.0, 3.0])
    ] * 10
    estimates_df = fit_robust_covariance(
        spark.createDataFrame(rows, "cohort string, point array<double>"),
        floors=[0.01, 0.01],
    )
    (_, _, constant_centre, constant_precision), (_, cohort_size, centre, precision) = (
        sorted(collect_rows(estimates_df))
    )

    offsets = points - centre
    support = points[
        np.argsort(np.einsum("ni,ij,nj->n", offsets, precision, offsets))[:1500]
    ]
    covariance = np.linalg.inv(precision)
    support_covariance = np.cov(support.T)
    assert cohort_size == 2000 and centre == pytest.approx(
        support.mean(axis=0), abs=0.02
    )
    assert covariance / covariance[0, 0] == pytest.approx(
        support_covariance / support_covariance[0, 0], abs=0.03
    )
    assert centre == pytest.approx([1, -2], abs=0.1)
    assert constant_centre == pytest.approx([3, 3]) and np.array(
        constant_precision
    ) == pytest.approx(np.eye(2) * 1e4, abs=1e-3)


def test_statistics_match_brute_force_and_small_cohorts_skip_outlier_detection(
    odd_docs,
):
    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        word_count, *_, repeated_count = counts = brute_force.text_statistics(text)
        failed = word_count < 20 or 100 * repeated_count > 30 * word_count
        return doc_id, *counts, failed, not failed, None

    result_df = apply_quality_rules(odd_docs)
    assert_same_rows(
        result_df,
        [build_expected_row(doc_id, text) for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    assert "Python" not in get_physical_plan(result_df)


def test_detects_outliers_by_source_with_fallback_to_language(spark):
    doc_specs = (
        [("web", prose)] * 200
        + [("web", junk)] * 10
        + [("tables", junk)] * 30
        + [(None, prose), (None, junk)]
    )
    docs_df = make_documents(
        spark,
        [
            (n, make_text(3 * n), "en", source, None)
            for n, (source, make_text) in enumerate(doc_specs)
        ],
    )
    rejected_df = (
        apply_quality_rules(docs_df, min_cohort=30).filter("NOT kept").select("doc_id")
    )
    assert_same_rows(rejected_df, [(n,) for n in [*range(200, 210), 241]])


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which every fourth document is low quality, most of them from a single source."""
    rows = [(n, prose(n), "en", "web", 0) for n in range(400) if n % 4]
    rows += [
        (n, junk(n), "en", "spam" if n % 40 else "web", 0) for n in range(0, 400, 4)
    ]
    return make_documents(spark, rows)


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (None, 1),
        (70, None),
        (71, 0),
        (71, 1),
        (1, 1),
        (9999, 0),
    ]
    return co_train(
        corpus,
        table(spark, "doc_id long, label int", labels),
        CoTrainingConfig(rounds=2, picks_per_class=20),
    )


def test_co_training_adds_pseudo_labels_and_classifies_held_out_documents(
    corpus, model
):
    scored_df = corpus.filter("doc_id >= 60").select(
        "doc_id", model.judge(F.col("lang"), F.col("source"), F.col("text"))
    )
    is_correct = np.array(
        [
            [(score >= 0.5) == (doc_id % 4 > 0) for score in scores]
            for doc_id, scores in collect_rows(scored_df)
        ]
    )
    combined_accuracy, content_accuracy, metadata_accuracy = is_correct.mean(axis=0)
    assert 40 <= model.pseudo_labels <= 160
    assert min(combined_accuracy, content_accuracy) >= 0.97 and metadata_accuracy >= 0.9


def test_all_three_scores_use_single_python_udf(corpus, model):
    scored_df = corpus.select(
        model.judge(F.col("lang"), F.col("source"), F.col("text"))
    )
    assert len(set(re.findall(r"pythonUDF\d+#\d+", get_physical_plan(scored_df)))) == 1


def test_materialized_view_scores_match_raw_text_scores(odd_docs, model):
    expected_df = odd_docs.select(
        "doc_id", model.judge(F.col("lang"), F.col("source"), F.col("text"))
    )
    assert_same_rows(
        materialize_views(odd_docs).select("doc_id", model.judge_stored()),
        collect_rows(expected_df),
    )


def test_unlabelled_corpus_is_scored_by_presence_of_words(spark, no_docs):
    empty_labels_df = table(spark, "doc_id long, label int", [])
    scored_df = score_documents(
        make_documents_from_texts(spark, ["word", " ", None]), empty_labels_df
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"), [(0, 1.0), (1, 0.0), (2, 0.0)]
    )
    assert score_documents(no_docs, empty_labels_df).isEmpty()


def test_filter_keeps_passing_rows_unchanged_and_drops_blank_texts(odd_docs, model):
    filtered_df = drop_low_quality(odd_docs, model)
    texts = [text for (text,) in collect_rows(filtered_df.select("text"))]
    assert filtered_df.dtypes == odd_docs.dtypes
    assert all(text and text.strip() for text in texts)
    assert (
        texts.count(prose(1)),
        texts.count(prose(3)),
        texts.count(prose(2, words=20_000)),
    ) == (2, 1, 1)


def test_drops_only_blank_texts_when_a_label_class_is_missing(spark, no_docs):
    model = co_train(no_docs, table(spark, "doc_id long, label int", [(0, 1)]))
    assert_same_rows(
        drop_low_quality(
            make_documents_from_texts(spark, [junk(0), None]), model
        ).select("doc_id"),
        [(0,)],
    )
    assert apply_quality_rules(no_docs).isEmpty()
