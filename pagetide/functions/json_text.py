"""Strict JSON reading with built-in expressions.

``from_json`` alone is too forgiving for a wire format: it ignores whatever follows the first value,
returns the readable half of a cut-off document, and reports a mistyped field in the same way as
broken syntax. Here the text is parsed as the only element of an array inside a small envelope, so
anything missing or left over damages the envelope and shows.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from pagetide.schemas import STRING, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# No text can know this name, so none can pass for valid by closing the envelope itself.
_END_SENTINEL = secrets.token_hex(8)


def decode_utf8(value: Column | str) -> Column:
    """Bytes as text; null if they are not valid UTF-8."""
    return F.try_validate_utf8(value)


def parse_flag(text: Column) -> Column:
    """Exactly ``true`` or ``false`` as a boolean; null for anything else."""
    return F.when(text.isin("true", "false"), text == "true")


def with_parsed_json(rows: DataFrame, text: Column, schema: DataType) -> DataFrame:
    """Parse ``text`` once and add three columns:

    * ``is_json``: the text is exactly one valid JSON value;
    * ``body``: that value read as ``schema``, or null if it cannot be, as when a struct meets no
      object. A mistyped field is null and leaves the others intact;
    * ``fits_schema``: the text is valid and nothing in it had to be nulled for its type.

    Only a text that does not fit the schema is read a second time, to tell a wrong type from
    broken syntax.
    """

    def assess(typed: Column) -> Column:
        is_valid_untyped = F.exists(
            F.array(_parse_in_envelope(text, STRING)), _is_valid_envelope
        )
        return F.struct(
            F.when(typed["fault"].isNull(), _is_valid_envelope(typed))
            .otherwise(is_valid_untyped)
            .alias("is_json"),
            _is_valid_envelope(typed).alias("fits_schema"),
            F.get(typed["members"]["values"], 0).alias("body"),
        )

    # Filters are not pushed through a generator. Behind a plain projection, every condition on a
    # parsed field would get its own copy of the parse.
    parsed = rows.select(
        "*", F.inline(F.transform(F.array(_parse_in_envelope(text, schema)), assess))
    )
    return parsed.withColumn("body", F.when(F.col("is_json"), F.col("body")))


def _parse_in_envelope(text: Column, kind: DataType) -> Column:
    enveloped = F.concat(
        F.lit('{"members":{"values":['), text, F.lit('],"' + _END_SENTINEL + '":null}}')
    )
    return F.from_json(
        enveloped,
        struct_of(members=MapType(STRING, ArrayType(kind)), fault=STRING),
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(envelope: Column) -> Column:
    members = envelope["members"]
    is_whole = (
        (F.size(members) == 2)
        & (F.size(members["values"]) == 1)
        & (F.get(F.map_keys(members), 1) == _END_SENTINEL)
    )
    return F.coalesce(envelope["fault"].isNull() & is_whole, F.lit(False))
