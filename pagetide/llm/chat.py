"""Format conversations as training texts with a loss mask, building each batch in a single Arrow buffer.

The chat template renders a turn as ``### role:``, a newline, the text, ``</turn>`` and a newline. Roles and texts are
escaped by doubling backslashes and inserting one after the first character of each delimiter. Delimiters therefore
appear only where the template emits them, and unescaping restores the original.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import (
    array_from_buffers,
    get_array_buffers,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from pagetide.llm.columns import evaluate_once, sanitize_text
from pagetide.operators.ordered import add_window_columns, collect_sorted_list

TURN_START = "### "
ROLE_END = ":\n"
TURN_END = "</turn>"
TURNS_PER_PART = 1024

_FOOTER = TURN_END + "\n"
# Slices are small because every byte copied needs an 8-byte index.
_SLICE_BYTES = 2 * 2**20
_SPAN_FIELDS = ["start", "end", "byte_start", "byte_end"]


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    The result has ``conv_id``, ``part_no``, ``part_count``, ``text`` and ``loss_spans``. The spans cover the texts of
    the ``loss_roles``, with ``start`` and ``end`` in code points and ``byte_start`` and ``byte_end`` in UTF-8 bytes
    (ends exclusive). To bound task memory, a conversation longer than ``turns_per_part`` turns is split into parts
    numbered 1 to ``part_count``. Concatenating the parts gives the full conversation.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    if turns_per_part < 1:
        raise ValueError(f"A part must hold at least one turn, not {turns_per_part}.")
    sanitized_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    numbered_df = add_window_columns(
        sanitized_df, ["conv_id"], ["unnumbered", "turn", "role", "text"]
    )
    part_no, part_count = (
        F.ceil(F.col(col_name) / turns_per_part)
        for col_name in ("position", "group_size")
    )
    grouped = numbered_df.groupBy(
        "conv_id", part_no.alias("part_no"), part_count.alias("part_count")
    )
    parts_df = grouped.agg(
        collect_sorted_list(F.struct("role", "text"), ["position"]).alias("turns")
    )

    def format_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            turn_bytes = sum(
                pc.binary_length(column).to_numpy()
                for column in conversations.flatten().flatten()
            )
            conv_indices = pc.list_parent_indices(conversations)
            row_sizes = np.bincount(
                conv_indices, turn_bytes + len(TURN_START + ROLE_END + _FOOTER)
            )
            for batch_slice in iter_slices(conversations, row_sizes, _SLICE_BYTES):
                yield _assemble(batch_slice, loss_roles)

    span_schema = ", ".join(f"{name} long" for name in _SPAN_FIELDS)
    formatted = F.arrow_udf(
        format_batches, f"text string, loss_spans array<struct<{span_schema}>>"
    )("turns")
    return parts_df.withColumn("formatted", formatted).select(
        "conv_id", "part_no", "part_count", "formatted.*"
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        return evaluate_once(
            fields,
            lambda pair: F.struct(
                _unescape(pair[0]).alias("role"), _unescape(pair[1]).alias("text")
            ),
        )

    return F.transform(F.array_remove(F.split(text, _FOOTER), ""), parse_turn)


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        start = span["byte_start"].cast("int")
        end = span["byte_end"].cast("int")
        return _unescape(F.substring(data, start + 1, end - start).cast("string"))

    return evaluate_once(
        text.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )


def _assemble(conversations: pa.Array, loss_roles: Sequence[str]) -> pa.Array:
    """Build the formatted text and loss spans of each conversation.

    Each turn has five segments. Output offsets are computed from their lengths, and each segment type is copied in
    one vectorized assignment.
    """
    roles, texts = (
        column.cast(pa.string()) for column in conversations.flatten().flatten()
    )
    conv_indices = pc.list_parent_indices(conversations).to_numpy()
    turn_start, role_end, footer = (
        pa.repeat(delimiter, len(roles))
        for delimiter in (TURN_START, ROLE_END, _FOOTER)
    )
    header = [turn_start, _escape(roles, [TURN_START, TURN_END, ROLE_END]), role_end]
    segments = [*header, _escape(texts, [TURN_START, TURN_END]), footer]

    lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(lengths.ravel())
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for i, segment in enumerate(segments):
        output[concat_ranges(byte_offsets[i : -1 : len(segments)], lengths[:, i])] = (
            get_array_buffers(segment)[0]
        )
    first_segment = len(segments) * lengths_to_offsets(np.bincount(conv_indices))
    formatted = array_from_buffers(output, byte_offsets[first_segment], pa.string())

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    loss_turns = np.flatnonzero(pc.is_in(roles, pa.array(loss_roles, pa.string())))
    text_idx = len(segments) * loss_turns + len(header)
    base_idx = first_segment[conv_indices[loss_turns]]
    bounds = [
        offsets[text_idx + i] - offsets[base_idx]
        for offsets in (char_offsets, byte_offsets)
        for i in (0, 1)
    ]
    span_counts = np.bincount(conv_indices[loss_turns], minlength=len(conversations))
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(span_counts),
        pa.StructArray.from_arrays(bounds, _SPAN_FIELDS),
    )
    return pa.StructArray.from_arrays([formatted, spans], ["text", "loss_spans"])


def _escape(values: pa.Array, delimiters: Sequence[str]) -> pa.Array:
    escaped = pc.replace_substring(values, "\\", "\\\\")
    for delimiter in delimiters:
        escaped = pc.replace_substring(
            escaped, delimiter, f"{delimiter[0]}\\{delimiter[1:]}"
        )
    return escaped


def _unescape(value: Column) -> Column:
    return F.regexp_replace(value, r"(?s)\\(.)", "$1")
