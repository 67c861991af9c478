"""Tests for the subsequence kernel against its definition, and the classifier on obfuscated and held-out insults."""

import math
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagetide.llm.queries import toxicity_scores
from pagetide.llm.tables import read_table, read_training_labels
from pagetide.llm.toxicity.classifier import (
    select_evidence_offset,
    drop_toxic,
    label_sentences,
    train_on_documents,
    train_on_sentences,
)
from pagetide.llm.toxicity.kernel import SubsequenceKernel
from pagetide.llm.toxicity.spans import Spans
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_from_texts, prose, table

# The toxic sentences in these tests are synthetic.
INSULTS = ["nincompoop", "blockhead", "halfwit"]


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        score
        for _, score in sorted(
            collect_rows(
                make_documents_from_texts(spark, texts).select(
                    "doc_id", model.score(F.col("text"))
                )
            )
        )
    ]


def test_kernel_matches_gap_weighted_subsequence_definition():
    def featurize(word: str) -> Counter:
        padded_word, weights = f"^{word}$", Counter()
        subsequences = [
            indices
            for n in (3, 4)
            for indices in combinations(range(len(padded_word)), n)
            if indices[-1] - indices[0] < n + 2
        ]
        gap_weights = [
            0.7 ** (indices[-1] - indices[0] + 1 - len(indices))
            for indices in subsequences
        ]
        for indices, weight in zip(subsequences, gap_weights):
            weights["".join(padded_word[i] for i in indices)] += weight / math.hypot(
                *gap_weights
            )
        return weights

    words = ["halfwit", "halxfwit", "witwit", "été", "a", ""]
    kernel = SubsequenceKernel()
    expected = np.array(
        [
            [
                sum(w * featurize(b)[key] for key, w in featurize(a).items())
                for b in words
            ]
            for a in words
        ]
    )
    strings = pa.array(words)
    coefficients = np.arange(len(words)) - 2.5
    assert kernel.matrix(strings, strings) == pytest.approx(expected, abs=1e-5)
    assert kernel.weighted_sum(strings, strings, coefficients) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )


def test_document_label_is_assigned_to_insult_not_duplicated_boilerplate():
    toxic = [
        f"{prose(n, 30)}. ba {INSULTS[n % 3]} ke. {prose(-n, 30)}" for n in range(30)
    ]
    duplicates = [
        f"{' '.join(f'q{a}{b}zz' for a in 'cdfgh' for b in 'cdfgh')}. ba halfwit ke"
    ] * 20
    texts = [*toxic, *duplicates, *[prose(n) for n in range(100, 300)]]
    sentences, labels = label_sentences(pa.array(texts), np.arange(len(texts)) < 50)
    assert set(sentences.filter(labels).to_pylist()) == {
        f"ba {insult} ke" for insult in INSULTS
    }


@pytest.fixture(scope="module")
def model():
    toxic = [f"{prose(n, 4)}{INSULTS[n % 3]} {prose(-n, 4)}" for n in range(60)]
    clean = [
        *[prose(n, 10) for n in range(500)],
        "a block of flats",
        "half of the head",
        "with wit",
        "",
        "12",
    ]
    return train_on_sentences(
        pa.array(toxic + clean), np.arange(len(toxic + clean)) < len(toxic)
    )


def test_detects_insults_obfuscated_by_spaces_or_inserted_characters(spark, model):
    # These are deliberately misspelt.
    obfuscated = [
        "h a l f w i t",
        "b.l.o.c.k.h.e.a.d",
        "half*wit",
        "bloxckhead",
        "nincoompoop",
    ]
    texts = [
        f"{prose(1, 20)} {word}" for word in [*obfuscated, "ba" * 30 + "-nincompoop"]
    ]
    assert (
        min(score_texts(spark, model, [*texts, f"{prose(1, 20_000)} HalfWit!"])) >= 0.5
    )
    assert (
        max(
            score_texts(
                spark, model, ["half a block ahead", prose(1, 20_000), "h a l", "f w i"]
            )
        )
        < 0.5
    )


def test_rejoins_split_insult_unless_both_halves_are_ordinary_words(spark, model):
    # These words are deliberately split.
    intact_score, *split_scores = score_texts(
        spark,
        model,
        ["ba nincompoop", "ba ninc ompoop", "ba N incompoop!", "ba nincom-\npoop"],
    )
    assert intact_score >= 0.5 and min(split_scores) >= intact_score - 1e-6
    assert "hal fwit" in model.broken and "half wit" not in model.broken
    assert max(score_texts(spark, model, ["half wit", "block head"])) < 0.5


def test_rejoins_only_adjacent_halves_within_same_text():
    texts = pa.array(
        ["hal", "fwit", "hal ba fwit", "fwit hal", "hal ckhead", "", "ba hal fwit"]
    )
    spans = Spans.of(texts, ["hal fwit", "blo ckhead"])
    indexed_spans = zip(spans.owner, spans.distinct.take(spans.index).to_pylist())
    assert [
        (text_index, span)
        for text_index, span in indexed_spans
        if len(span) > len("ckhead")
    ] == [(6, "halfwit")]


def test_only_toxic_words_accumulate_toward_evidence_offset(spark, model):
    texts = ["bloxckhead", f"bloxckhead {prose(1, 5000)}", "bloxckhead ba bloxckhead"]
    single_score, padded_score, repeated_score = score_texts(spark, model, texts)
    margin = math.log(single_score / (1 - single_score)) / 3
    assert (
        padded_score == pytest.approx(single_score, abs=1e-5)
        and repeated_score > single_score
    )
    lenient_model = replace(model, allowance=1.5 * margin)
    assert [score >= 0.5 for score in score_texts(spark, lenient_model, texts)] == [
        False,
        False,
        True,
    ]


def test_evidence_offset_increases_only_for_false_positives_and_stays_below_toxic_margin():
    is_toxic = np.array([False, False, True, True])
    assert select_evidence_offset(np.array([-np.inf, -0.2, 1, 5]), is_toxic) == 0
    assert select_evidence_offset(np.array([0.1, 0.4, 1, 5]), is_toxic) == 0.5
    assert select_evidence_offset(np.array([0.7, 2, 4, 5]), is_toxic) < 1


def test_edge_case_rows_are_unchanged_and_empty_texts_score_zero(
    spark, odd_docs, no_docs, model
):
    filtered_df = drop_toxic(
        odd_docs.union(make_documents_from_texts(spark, ["you halfwit"])), model
    )
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_same_rows(filtered_df.select(filtered_df.columns[:5]), EDGE_CASE_ROWS)
    assert score_texts(spark, model, [None, "", "1 2 3"]) == [0, 0, 0]
    assert drop_toxic(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(3, 1)], [(0, 1), (1, 0), (None, 1), (4, None)]]
)
def test_scores_zero_without_usable_training_data(spark, odd_docs, labels):
    model = train_on_documents(odd_docs, table(spark, "doc_id long, label int", labels))
    assert score_texts(spark, model, ["one halfwit"]) == [0]


def test_classifies_held_out_documents_without_label_leakage(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    confusion = Counter(collect_rows(held_out_df.select("toxic", "predicted")))
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
        and confusion[1, 1]
    )
    assert held_out_df.join(
        read_training_labels(spark, sample_dir, "toxic"), "doc_id"
    ).isEmpty()
