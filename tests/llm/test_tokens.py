"""Tests for the SentencePiece codec and sequence packing against reference tokenizers run on unsplit texts."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pagetide.llm.byte_pairs import DEFAULT_TOKENIZER, encode_texts, load_encoding
from pagetide.llm.packing import assemble_sequences, pack_documents
from pagetide.llm.piece_surfaces import PieceSurfaces
from pagetide.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    build_corpus_codec,
    find_common_words,
)
from pagetide.session import default_settings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_documents_from_texts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_random_texts(count: int) -> list[str]:
    """Generate random texts that exercise edge cases in whitespace splitting."""
    rng = random.Random(0)
    fragments = [
        *"    \n\t\r▁a'é1.!😀中  　 \x85\x1f",
        "'s",
        "the",
        "[ x]",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(count)]


@pytest.mark.parametrize("max_words", [0, 100, 100_000])
def test_codec_matches_sentencepiece_for_any_lookup_table_size(spark, max_words):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(DEFAULT_MODEL))
    texts = EDGE_CASE_TEXTS * 2 + generate_random_texts(600)
    docs_df = make_documents_from_texts(spark, texts)
    round_trip_df = docs_df.select(
        "doc_id",
        build_corpus_codec(docs_df, max_words=max_words).round_trip(F.col("text")),
    )
    expected_ids = tokenizer.encode([text or "" for text in texts])
    assert_same_rows(
        round_trip_df,
        [(n, (ids, tokenizer.decode(ids))) for n, ids in enumerate(expected_ids)],
    )


def test_encode_and_decode_work_as_separate_steps(spark, no_docs):
    codec = PieceCodec()
    encoded_df = make_documents_from_texts(spark, ["Hello  world", None]).select(
        codec.encode(F.col("text")).alias("ids")
    )
    decoded_df = encoded_df.select(
        codec.decode(F.col("ids")), codec.decode(F.lit(None).cast("array<int>"))
    )
    assert_same_rows(decoded_df, [("Hello  world", ""), ("", "")])
    assert no_docs.select(build_corpus_codec(no_docs).encode(F.col("text"))).isEmpty()


def test_decode_matches_sentencepiece_for_arbitrary_id_sequences():
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(DEFAULT_MODEL))
    surfaces = PieceSurfaces(tokenizer)
    rng = random.Random(0)
    byte_pieces = [f"<0x{byte:02X}>" for byte in " \né▁".encode()]
    edge_case_ids = tokenizer.piece_to_id(
        ["<unk>", "<s>", "</s>", "▁", "▁▁", "▁the", "ing", *byte_pieces]
    )
    random_batches = [
        [rng.choices(edge_case_ids, k=rng.randrange(5)) for _ in range(2)]
        for _ in range(3000)
    ]
    vocab_batch = [
        [n, n] for n in range(tokenizer.get_piece_size()) if not tokenizer.is_byte(n)
    ]
    for batch in [*random_batches, vocab_batch, []]:
        ids_array = pa.array([edge_case_ids, *batch], pa.list_(pa.int32())).slice(1)
        assert surfaces.decode(ids_array).to_pylist() == [
            tokenizer.decode(ids) for ids in batch
        ]
    with pytest.raises(ValueError, match="only the ids"):
        surfaces.decode(pa.array([[5, tokenizer.get_piece_size()]]))


def test_lookup_table_respects_max_words_and_prefers_common_words(spark):
    words_df = find_common_words(
        make_documents_from_texts(spark, [f"common rare{n}" for n in range(30)]),
        max_words=10,
    )
    assert_same_rows(words_df.select("word"), [(" common",)])


def test_bpe_ids_match_tokenizers_library():
    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))
    texts = EDGE_CASE_TEXTS[1:] + generate_random_texts(3000)
    encoded = encode_texts(load_encoding(), pa.array(["skipped", *texts]).slice(1))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
    ] == expected
    assert encode_texts(load_encoding(), pa.array([""])).to_pylist() == [b""]
    with pytest.raises(ValueError, match="plain byte-level"):
        load_encoding(tokenizer_file("word_bpe_49k.json"))


def test_packs_each_token_exactly_once_without_gaps(spark, odd_docs):
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        packed_df = pack_documents(odd_docs, sequence_tokens=48)
    position, documents = 0, []
    sorted_pieces = sorted(collect_rows(packed_df), key=lambda row: row[-2:])
    for doc_id, start, length, ids, doc_tokens, sequence_id, offset in sorted_pieces:
        assert (sequence_id, offset) == divmod(
            position, 48
        ) and 0 < length <= 48 - offset
        if start == 0:
            documents.append((doc_id, doc_tokens, []))
        assert (doc_id, doc_tokens, start) == (
            *documents[-1][:2],
            len(documents[-1][2]),
        )
        documents[-1][2].extend(np.frombuffer(ids, "<u4", length).tolist())
        position += length

    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))
    expected = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for n, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter((n, size, *ids) for n, size, ids in documents) == Counter(
        (n, len(ids), *ids) for n, ids in expected
    )


@pytest.mark.parametrize(
    ("count", "last"), [(9, [7, 7, 7, 1, 1, 1]), (10, [7, 7, 7, 7])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, count, last):
    pieces_df = pack_documents(
        make_documents_from_texts(spark, [None] * count), sequence_tokens=6, end_id=7
    )
    sequences_df = assemble_sequences(pieces_df, sequence_tokens=6, pad_id=1)
    assert_same_rows(
        sequences_df.select("input_ids", F.size("boundaries")),
        [([7] * 6, 6), (last, count - 6)],
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert assemble_sequences(pack_documents(no_docs)).isEmpty()
