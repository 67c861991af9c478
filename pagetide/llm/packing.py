"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes and materializes each partition, recording each document's offset within it. Prefix sums of
the partition token counts then give each document's global offset, and the second pass splits documents at sequence
boundaries. Neither pass shuffles tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.batches import (
    get_array_buffers,
    map_slices,
    lengths_to_offsets,
    iter_slices,
)
from pagetide.llm.byte_pairs import encode_texts, load_encoding
from pagetide.llm.columns import evaluate_once, sanitize_text
from pagetide.operators.ordered import collect_sorted_list
from pagetide.sources.folders import materialize

SEQUENCE_TOKENS = 1024

_ID_BYTES = 4
_SLICE_BYTES = 4 * 2**20


def pack_documents(
    docs_df: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split tokenized documents at sequence boundaries and return one row per chunk.

    Each row has ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (packed little-endian
    uint32), ``doc_tokens``, ``sequence_id`` (zero-based) and ``offset`` (token offset in the sequence). Only the last
    sequence may be incomplete.

    Every input row is a document, including duplicates and rows with a null ID, and is terminated with ``end_id``.
    A null or empty text produces only that token. Documents are packed in input partition and row order, so sort or
    shuffle them first if order matters. Other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError(
            f"A sequence must hold at least one token, not {sequence_tokens}."
        )
    # Materialize the first pass so that later task retries cannot change the document order.
    tokenized_df = materialize(_tokenize(docs_df, end_id, tokenizer_path), "tokens")
    totals_df = tokenized_df.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    offsets_df = totals_df.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"),
    )
    # Safe to broadcast: there is only one row per input partition.
    joined_df = tokenized_df.join(F.broadcast(offsets_df), "part")

    doc_start = F.col("before") + F.col("part_offset")
    doc_end = doc_start + F.col("doc_tokens")

    def build_chunk(ids: Column, sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_tokens
        chunk_start = F.greatest(doc_start, sequence_start)
        start = chunk_start - doc_start
        length = F.least(doc_end, sequence_start + sequence_tokens) - chunk_start
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring(
                ids,
                (_ID_BYTES * start + 1).cast("int"),
                (_ID_BYTES * length).cast("int"),
            ).alias("ids"),
            F.col("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (chunk_start - sequence_start).alias("offset"),
        )

    seq_ids = F.sequence(
        *[
            F.call_function("div", pos, F.lit(sequence_tokens))
            for pos in (doc_start, doc_end - 1)
        ]
    )
    chunks = evaluate_once(
        F.col("ids"),
        lambda ids: F.transform(seq_ids, lambda seq_id: build_chunk(ids, seq_id)),
    )
    return joined_df.select("doc_id", F.inline(chunks))


def assemble_sequences(
    chunks_df: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Combine chunks into training rows of ``sequence_id``, ``input_ids``, unpadded ``length`` and ``boundaries``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """

    def unpack_ids(packed: pa.Array) -> pa.Array:
        data, offsets = get_array_buffers(packed)
        return pa.ListArray.from_arrays(offsets // _ID_BYTES, data.view("<i4"))

    length = F.col("length")
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.aggregate(
            collect_sorted_list(F.col("ids"), ["offset"]),
            F.lit(b""),
            lambda a, b: F.concat(a, b),
        ).alias("ids"),
        F.sum(length).alias("length"),
        collect_sorted_list(
            F.struct("doc_id", "start", "offset", "length"), ["offset"]
        ).alias("boundaries"),
    )
    pad_length = (
        F.when(F.bit_count(length) == 1, 0)
        .otherwise(sequence_tokens - length)
        .cast("int")
    )
    input_ids = F.concat(
        map_slices(F.col("ids"), unpack_ids, "array<int>"),
        F.array_repeat(F.lit(pad_id), pad_length),
    )
    return sequences_df.select(
        "sequence_id", input_ids.alias("input_ids"), "length", "boundaries"
    )


def _tokenize(docs_df: DataFrame, end_id: int, tokenizer_path: str | None) -> DataFrame:
    broadcast_encoding = docs_df.sparkSession.sparkContext.broadcast(
        load_encoding(tokenizer_path)
    )
    end_id_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_count = 0
        for batch in batches:
            binary_type = (
                pa.large_binary()
                if batch["text"].type == pa.large_string()
                else pa.binary()
            )
            for rows in iter_slices(
                batch, pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                ids = encode_texts(
                    broadcast_encoding.value, rows["text"].cast(pa.string())
                )
                ids = pc.binary_join_element_wise(ids, end_id_bytes, b"").cast(
                    binary_type
                )
                offsets = token_count + lengths_to_offsets(
                    pc.binary_length(ids).to_numpy() // _ID_BYTES
                )
                token_count = offsets[-1]
                partition_ids = np.full(
                    len(rows), TaskContext.get().partitionId(), np.int32
                )
                yield pa.record_batch(
                    [
                        rows["doc_id"],
                        ids,
                        np.diff(offsets),
                        partition_ids,
                        offsets[:-1],
                    ],
                    list(schema),
                )

    doc_id_type = docs_df.schema["doc_id"].dataType.simpleString()
    schema = {
        "doc_id": doc_id_type,
        "ids": "binary",
        "doc_tokens": "long",
        "part": "int",
        "part_offset": "long",
    }
    texts_df = docs_df.select("doc_id", sanitize_text("text").alias("text"))
    return texts_df.mapInArrow(
        tokenize_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in schema.items()),
    )
