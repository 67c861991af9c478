"""Decode records, the flat JSON messages on the processed topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.json_text import parse_flag, decode_utf8, with_parsed_json
from pagetide.functions.times import parse_time
from pagetide.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA, STRING, struct_of
from pagetide.sources.data_folder import processed_topic

ALL_FIELDS = tuple(RECORD_SCHEMA.names)

_PARSERS = {"created_at": parse_time, "user_is_bot": parse_flag}


def decode_records(
    messages: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Decode each message into a row with ``is_object`` and the typed ``fields`` of ``schemas.RECORD_SCHEMA``.

    Every field is parsed as a string first, so ``9`` and ``"9"`` are the same id. Unparseable values
    become null, as do all fields of a message that is not a JSON object. Spark cannot push column
    pruning into the parser, so request only the fields you need.
    """

    def parse_field(name: str) -> Column:
        text = F.col("body")[name]
        return (_PARSERS[name](text) if name in _PARSERS else text).alias(name)

    parsed = with_parsed_json(
        messages, decode_utf8("msg_value"), struct_of(**dict.fromkeys(fields, STRING))
    )
    return parsed.select(
        *MESSAGE_SCHEMA.names,
        F.col("body").isNotNull().alias("is_object"),
        *map(parse_field, fields)
    )


def load_records(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Load all records retained in the data directory's processed topic."""
    return decode_records(processed_topic(spark, data_dir).read(spark), fields)
