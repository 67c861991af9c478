"""Schema drift detection: observed fields and JSON types compared with the declared schema."""

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from pagetide.functions.json_text import decode_utf8, with_parsed_json
from pagetide.schemas import RAW_EVENT_SCHEMA, STRING, struct_of
from pagetide.session import default_settings
from pagetide.sources.data_folder import input_topic
from pagetide.sources.folders import materialize

# Tokenize variant schema strings such as OBJECT<`$a`: STRING, b: ARRAY<BIGINT>> and map their type
# names to JSON types. Unlisted type names are numeric.
_SCHEMA_TOKEN_PATTERN = re.compile(
    r"(?:(?:(?P<name>\w+)|`(?P<quoted>(?:[^`]|``)*)`): )?(?P<type>[A-Z]+)(?P<opens><)?|>"
)
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message count and first/last seen times for each field path and JSON type in the raw events.

    Nested objects are traversed to any depth; arrays are not. Ingestion drops undeclared paths and reads
    declared paths with an unexpected type as null. There are few distinct schemas, so messages are
    counted by schema first, and only the schemas are flattened into paths.
    """
    # JSON allows duplicate keys and ingestion keeps the last value. Variant parsing needs this setting to match.
    with default_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        schema_counts = materialize(
            _count_by_schema(input_topic(spark, data_dir).read(spark)), "event-shapes"
        )
    return (
        schema_counts.select("*", F.inline(_extract_typed_paths(F.col("shape"))))
        .groupBy("field_path", "json_type")
        .agg(
            F.col("field_path")
            .isin(list(_declared_paths(RAW_EVENT_SCHEMA)))
            .alias("is_declared"),
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _count_by_schema(messages: DataFrame) -> DataFrame:
    documents = with_parsed_json(
        messages, decode_utf8("msg_value"), VariantType()
    ).where(F.col("body").isNotNull())
    return documents.groupBy(F.schema_of_variant("body").alias("shape")).agg(
        F.count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )


def _declared_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _declared_paths(field.dataType, f"{prefix}{field.name}.")


def _extract_typed_paths(schema_col: Column) -> Column:
    """Extract distinct (field_path, json_type) pairs from a variant schema string, excluding array contents."""

    def parse_paths(schema_string: str) -> list[tuple[str, str]]:
        typed_paths, parent_stack = set(), []
        for token in _SCHEMA_TOKEN_PATTERN.finditer(schema_string):
            if not token["type"]:
                parent_stack.pop()
                continue
            # The document root and array elements are unnamed.
            name = (
                token["name"]
                if token["quoted"] is None
                else token["quoted"].replace("``", "`")
            )
            path = [*parent_stack[1:], name]
            if None not in path:
                typed_paths.add(
                    (".".join(path), _JSON_TYPES.get(token["type"], "number"))
                )
            if token["opens"]:
                parent_stack.append(name)
        return list(typed_paths)

    @F.pandas_udf(ArrayType(struct_of(field_path=STRING, json_type=STRING)))
    def parse_paths_udf(schema_strings: pd.Series) -> pd.Series:
        return schema_strings.map(parse_paths)

    return parse_paths_udf(schema_col)
