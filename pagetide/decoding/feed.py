"""Parse and classify lines from the server-sent events (SSE) feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.functions.json_text import with_parsed_json

DATA_PREFIX = "data: "

IGNORED = "ignored"
INVALID = "invalid"
DROPPED = "dropped"
PUBLISHED = "published"

# JSON values treated as empty: null, false, any zero, and the empty string, array and object.
_EMPTY_VALUE = (
    r'\A\s*(?:null|false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?|""|\[\s*\]|\{\s*\})\s*\z'
)


def classify_lines(lines: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Add each line's ``payload``, its ``body`` parsed with the optional ``schema``, and its ``kind``.

    A line is ignored unless it starts with exactly ``data: ``. The remainder is classified as invalid
    (malformed JSON), dropped (an empty value) or published.
    """
    text = F.col("line_text")
    payload = F.col("payload")
    extracted_payload = F.when(
        text.startswith(DATA_PREFIX), F.substr(text, F.lit(len(DATA_PREFIX) + 1))
    )
    kind = (
        F.when(payload.isNull(), IGNORED)
        .when(~F.col("is_json"), INVALID)
        .when(payload.rlike(_EMPTY_VALUE), DROPPED)
        .otherwise(PUBLISHED)
    )
    parsed = with_parsed_json(
        lines.withColumn("payload", extracted_payload), payload, schema or StructType()
    )
    return parsed.select(*lines.columns, payload, "body", kind.alias("kind"))


def classify_payloads(lines: DataFrame) -> DataFrame:
    """Classify the data lines, replacing ``line_text`` with ``payload`` and ``kind``."""
    return classify_lines(filter_data_lines(lines)).drop("line_text", "body")


def to_publishable_messages(payloads: DataFrame) -> DataFrame:
    """Wrap publishable payloads, unchanged, as messages in a single topic partition with line ids as offsets."""
    return payloads.filter(F.col("kind") == PUBLISHED).select(
        F.col("received_at").alias("msg_time"),
        F.lit(0).alias("msg_partition"),
        F.col("line_id").alias("msg_offset"),
        F.col("payload").cast("binary").alias("msg_value"),
    )


def filter_invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Return the classified payloads that are not valid JSON, such as those truncated by a disconnect."""
    return payloads.filter(F.col("kind") == INVALID).select(
        "line_id", "connection_id", "received_at", "payload"
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have a payload. The predicate is pushed down to the scan."""
    return lines.filter(F.col("line_text").startswith(DATA_PREFIX))
