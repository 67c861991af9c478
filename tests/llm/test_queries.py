"""Tests for the report queries built on the corpus operators. All texts and addresses are synthetic."""

import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pagetide.llm import queries
from pagetide.llm.sentence_pieces import DEFAULT_MODEL
from pagetide.llm.tables import read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import write_corpus

TEXTS = {
    1: None,
    2: "Hello world",
    3: "hello  WORLD",
    4: "😀 10.0.0.1 a@b.org, write to ada [at] example [dot] org",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rows = [(doc_id, text, None, None, None) for doc_id, text in TEXTS.items()]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, [])


def test_pii_spans_are_sorted_by_kind_then_position(spark, data_dir):
    pii_row = (
        4,
        1,
        1,
        0,
        0,
        sha256("email:11:18,ip:2:10"),
        "email:11:18,email:29:55,ip:2:10",
    )
    clean_rows = [(doc_id, 0, 0, 0, 0, sha256(""), "") for doc_id in (1, 2, 3)]
    assert_same_rows(
        queries.personal_data_spans(spark, data_dir), [pii_row, *clean_rows]
    )


def test_fingerprints_are_hex_encoded(spark, data_dir):
    expected = [
        (n, f"{brute_force.shingle_fingerprint(text):016x}", 2 if n == 3 else n)
        for n, text in TEXTS.items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_sentence_piece_digests_hash_token_ids_and_decoded_text(spark, data_dir):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    encoded = {doc_id: tokenizer.encode(text or "") for doc_id, text in TEXTS.items()}
    assert_same_rows(
        queries.sentence_piece_digests(spark, data_dir),
        [
            (
                n,
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(tokenizer.decode(ids)),
            )
            for n, ids in encoded.items()
        ],
    )


def test_packed_piece_checksum_includes_token_ids_and_eos_id(spark, data_dir):
    pieces_df = (
        queries.packed_pieces(spark, data_dir)
        .filter("doc_id <= 2")
        .drop("sequence_id", "offset")
    )
    ids_by_doc = {1: [0], 2: [15496, 995, 0]}
    assert_same_rows(
        pieces_df,
        [
            (n, 0, len(ids), zlib.crc32(np.array(ids, "<u4")), len(ids))
            for n, ids in ids_by_doc.items()
        ],
    )


def test_predicts_quality_labels_for_held_out_sample_documents(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = collect_rows(scored_df.select("doc_id", "held_out", "predicted", "quality"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean(
            [predicted == label for _, held_out, predicted, label in rows if held_out]
        )
        >= 0.97
    )
