"""Decode and validate raw events, the nested JSON messages on the input topic."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from pagetide.functions.json_text import parse_flag, decode_utf8, with_parsed_json
from pagetide.functions.times import to_utc_date, parse_time
from pagetide.schemas import (
    MESSAGE_METADATA_SCHEMA,
    BOOLEAN,
    LONG,
    MESSAGE_SCHEMA,
    RAW_EVENT_SCHEMA,
    STRING,
    struct_of,
)

# Maps each record field, in output order, to its path in the raw event.
_RECORD_PATHS = {
    "domain": "meta.domain",
    "created_at": "meta.dt",
    "page_id": "page_id",
    "page_title": "page_title",
    "user_is_bot": "performer.user_is_bot",
    "user_id": "performer.user_id",
    "user_text": "performer.user_text",
}


def flatten_to_record_messages(messages: DataFrame) -> DataFrame:
    """Flatten each raw event into a JSON record. Null fields are omitted, so unparseable input yields ``{}``."""
    record = F.struct(*[field.alias(name) for name, field in _record_fields().items()])
    value = F.to_json(record, {"ignoreNullFields": "true"}).cast("binary")
    return _parse(messages, _build_record_subschema()).select(
        *MESSAGE_METADATA_SCHEMA.names, value.alias("msg_value")
    )


def decode_event_records(messages: DataFrame) -> DataFrame:
    """Decode raw events directly into typed records, identical to those decoded from the processed topic."""
    fields = _record_fields()
    fields.update(
        created_at=parse_time(fields["created_at"]),
        page_id=fields["page_id"].cast("string"),
        user_id=fields["user_id"].cast("string"),
    )
    return _parse(messages, _build_record_subschema()).select(
        *MESSAGE_SCHEMA.names,
        F.col("body").isNotNull().alias("is_object"),
        *[field.alias(name) for name, field in fields.items()],
    )


def decode_repaired_records(messages: DataFrame) -> DataFrame:
    """Return typed records for messages that are valid after coercing quoted ids and flags.

    Ids must be 64-bit integers in canonical decimal form, and flags must be ``true`` or ``false``.
    """
    raw_fields = _record_fields()

    def canonical_integer_or_null(text: Column) -> Column:
        return F.when(text.try_cast(LONG).cast("string") == text, text)

    repaired_fields = {
        name: canonical_integer_or_null(raw_fields[name])
        for name in ("page_id", "user_id")
    }
    repaired_fields["user_is_bot"] = parse_flag(raw_fields["user_is_bot"])
    is_lossless = reduce(
        and_,
        [
            raw_fields[name].isNull() | value.isNotNull()
            for name, value in repaired_fields.items()
        ],
    )
    fields = (
        raw_fields
        | repaired_fields
        | {"created_at": parse_time(raw_fields["created_at"])}
    )
    repairable_messages = _parse(
        messages, _build_record_subschema(STRING, STRING)
    ).filter(is_lossless)
    records = repairable_messages.select(
        *MESSAGE_METADATA_SCHEMA.names,
        *[field.alias(name) for name, field in fields.items()],
    )
    return records.dropna(subset=["page_id", "domain", "created_at"])


def decode_full_events(messages: DataFrame) -> DataFrame:
    """Decode all schema fields from messages that are JSON objects, and add the UTC ``event_date``."""
    return select_events(parse_with_full_schema(messages))


def parse_with_full_schema(messages: DataFrame) -> DataFrame:
    """Return message metadata with the parsed ``body``, or with the raw bytes and a ``reason`` if not a JSON object."""
    unparsed_value = F.when(F.col("body").isNull(), F.col("msg_value")).alias(
        "msg_value"
    )
    return _parse(messages, RAW_EVENT_SCHEMA).select(
        *MESSAGE_METADATA_SCHEMA.names,
        unparsed_value,
        _non_object_reason().alias("reason"),
        "body",
    )


def select_events(parsed: DataFrame) -> DataFrame:
    """Select parsed messages that are JSON objects, expand their fields to columns and add the UTC ``event_date``."""
    schema_uri_field, *other_fields = RAW_EVENT_SCHEMA.names
    return parsed.filter(F.col("body").isNotNull()).select(
        "msg_partition",
        "msg_offset",
        to_utc_date(parse_time(F.col("body.meta.dt"))).alias("event_date"),
        F.col("body")[schema_uri_field].alias("schema_uri"),
        *[f"body.{name}" for name in other_fields],
    )


def select_non_objects(parsed: DataFrame) -> DataFrame:
    """Select parsed messages that are not valid JSON objects, with their raw bytes and rejection ``reason``."""
    return parsed.filter(F.col("body").isNull()).drop("body")


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add the first ``reason`` a message would lose fields downstream, or null if it is valid.

    A missing performer is not an error, since pages can be created anonymously.
    """
    fields = _record_fields()
    reason = (
        _non_object_reason()
        .when(~F.col("fits_schema") & _has_mistyped_id_or_flag(), "wrong_type")
        .when(fields["page_id"].isNull(), "no_page_id")
        .when(fields["domain"].isNull(), "no_domain")
        .when(parse_time(fields["created_at"]).isNull(), "bad_time")
    )
    return _parse(messages, _build_record_subschema()).select(
        *MESSAGE_SCHEMA.names, reason.alias("reason")
    )


def _parse(messages: DataFrame, schema: StructType) -> DataFrame:
    return with_parsed_json(messages, decode_utf8("msg_value"), schema)


def _build_record_subschema(
    id_type: DataType = LONG, flag_type: DataType = BOOLEAN
) -> StructType:
    """Build the subset of the event schema needed for a record, so the parser skips all other fields."""
    return struct_of(
        meta=struct_of(domain=STRING, dt=STRING),
        page_id=id_type,
        page_title=STRING,
        performer=struct_of(user_is_bot=flag_type, user_id=id_type, user_text=STRING),
    )


def _record_fields() -> dict[str, Column]:
    return {name: F.col(f"body.{path}") for name, path in _RECORD_PATHS.items()}


def _non_object_reason() -> Column:
    return (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
        .when(~F.col("is_json"), "malformed")
        .when(F.col("body").isNull(), "not_object")
    )


def _has_mistyped_id_or_flag() -> Column:
    """Check whether an id or flag is null under its declared type but non-null when parsed as a string."""

    def non_null_mask(event: Column) -> Column:
        fields = (
            event["page_id"],
            event["performer"]["user_id"],
            event["performer"]["user_is_bot"],
        )
        return F.array(*[field.isNotNull() for field in fields])

    parsed_as_strings = F.from_json(
        decode_utf8("msg_value"), _build_record_subschema(STRING, STRING)
    )
    return F.exists(
        F.array(parsed_as_strings),
        lambda event: non_null_mask(event) != non_null_mask(F.col("body")),
    )
