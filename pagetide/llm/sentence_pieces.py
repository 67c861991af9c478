"""SentencePiece tokenization of a corpus using a lookup table of its distinct space-prefixed words.

If no piece crosses a word boundary, a text's token ids are the concatenated ids of its words, each including its
leading spaces. Spark finds the distinct words in the corpus and tokenizes each once; tasks then look up their words in
that table and reassemble the ids in order. Only the vocabulary is shuffled, never the texts.
"""

import copy
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pagetide.llm.batches import (
    SLICE_BYTES,
    Words,
    array_from_buffers,
    get_array_buffers,
    map_slices,
    iter_slices,
)
from pagetide.llm.columns import sanitize_text
from pagetide.llm.piece_surfaces import PieceSurfaces
from pagetide.sources.folders import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_TABLE_WORDS = 500_000
MAX_TABLE_WORD_BYTES = 64

_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceCodec:
    """Encodes and decodes exactly as the sentencepiece library does, without sampling or BOS/EOS tokens.

    Null text encodes to an empty array, and null ids decode to an empty string. The methods return column
    expressions, so rows and other columns are unaffected. The model is loaded from ``TOKENIZER_DIR`` by default and
    serialized with the tasks.
    """

    def __init__(self, model_path: str | None = None):
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self._model = SentencePieceProcessor(model_file=path)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        if (
            any(_MARKER in piece.lstrip(_MARKER) for piece in pieces)
            or self._model.normalize("a") != _MARKER + "a"
        ):
            raise ValueError(
                f"{path} does not mark every word's start, or has pieces that span several words."
            )
        self._final_space = self._model.encode("a ")[len(self._model.encode("a")) :]
        self._table = None

    def with_table(self, words: DataFrame) -> "PieceCodec":
        """Tokenize each space-prefixed ``word`` and return a codec that uses the result as a broadcast lookup table.

        ``words`` is collected to the driver, so its size must be bounded. Words missing from the table are tokenized
        once per slice in which they occur, so the table never affects the result.
        """
        table = words.select(
            "word", map_slices(F.col("word"), self._segment, "binary").alias("ids")
        ).toArrow()
        columns = (
            table["word"].cast(pa.string()).combine_chunks(),
            table["ids"].cast(pa.binary()).combine_chunks(),
        )
        codec = copy.copy(self)
        codec._table = words.sparkSession.sparkContext.broadcast(columns)
        return codec

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids."""
        return map_slices(sanitize_text(text), self._encode, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. Null elements are skipped, and an out-of-vocabulary id raises an error."""
        surfaces = PieceSurfaces(self._model)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return surfaces.decode(id_lists)

        return F.arrow_udf(decode_batch, "string")(
            F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")
        )

    def round_trip(self, text: Column) -> Column:
        """Return a struct of a text's token ``ids`` and their ``decoded`` text, computed in a single Python UDF."""
        surfaces = PieceSurfaces(self._model)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return pa.StructArray.from_arrays(
                [ids, surfaces.decode(ids)], ["ids", "decoded"]
            )

        return map_slices(
            sanitize_text(text), encode_and_decode, "ids array<int>, decoded string"
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        words = _split_marked_words(texts)
        lookup_words, lookup_ids = (
            self._table.value
            if self._table
            else (pa.array([], pa.string()), pa.array([], pa.binary()))
        )
        indices = pc.index_in(lookup_words, words.distinct)
        hits = indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words.distinct)) == 0)
        ids = pa.concat_arrays(
            [
                lookup_ids.filter(indices.is_valid()),
                self._segment(words.distinct.take(misses)),
            ]
        )
        data, offsets = get_array_buffers(
            words.join_back(ids.take(np.argsort(np.concatenate([hits, misses]))))
        )
        return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))

    def _segment(self, words: pa.Array) -> pa.Array:
        # SentencePiece prepends one word-boundary marker to any non-empty input.
        unprefixed = [word[1:] for word in words.to_pylist()]
        encoded = zip(unprefixed, self._model.encode(unprefixed, num_threads=1))
        id_lists = pa.array(
            [ids if word else self._final_space for word, ids in encoded],
            pa.list_(pa.int32()),
        )
        return array_from_buffers(
            id_lists.values.to_numpy(), 4 * id_lists.offsets.to_numpy(), pa.binary()
        )


def build_corpus_codec(
    docs: DataFrame, model_path: str | None = None, max_words: int = MAX_TABLE_WORDS
) -> PieceCodec:
    """Build a codec with a lookup table of the most common words in the ``text`` column.

    The table holds at most ``max_words`` words, each up to ``MAX_TABLE_WORD_BYTES`` bytes long.
    """
    return PieceCodec(model_path).with_table(find_common_words(docs, max_words))


def find_common_words(docs: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` space-prefixed words with the highest ``spread`` (number of slices containing them).

    Tied words are kept or dropped together. Words are deduplicated within each slice, so even the most common word
    forms a small group in the shuffle.
    """

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(
                batch[0], pc.binary_length(batch[0]).to_numpy(), SLICE_BYTES
            ):
                words = _split_marked_words(text_slice.cast(pa.string())).distinct
                short_words = words.filter(
                    pc.less_equal(pc.binary_length(words), MAX_TABLE_WORD_BYTES)
                )
                yield pa.record_batch({"word": short_words.cast(batch[0].type)})

    words = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        extract_distinct_words, "word string"
    )
    word_counts = materialize(
        words.groupBy("word").agg(F.count("*").alias("spread")), "vocabulary"
    )
    histogram = (
        word_counts.groupBy("spread")
        .count()
        .orderBy(F.desc("spread"))
        .limit(max_words + 1)
        .toArrow()
    )
    excluded_freqs = histogram["spread"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_words
    ]
    return word_counts.filter(F.col("spread") > int(excluded_freqs.max(initial=0)))


def _split_marked_words(texts: pa.Array) -> Words:
    """Prepend a space to non-empty texts and split before each run of spaces. A literal marker counts as a space."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
    )
    return Words.cut(
        prefixed,
        lambda prev_byte, _: (prev_byte != ord(" "))
        & (prev_byte != _MARKER.encode()[-1]),
    )
