"""Builders for small test inputs. All domains, users and pages are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.decoding.records import decode_records
from pagetide.operators.skew import MIN_HOT_ROWS_SETTING
from pagetide.schemas import MESSAGE_SCHEMA
from pagetide.sources.data_folder import INPUT_TOPIC, PROCESSED_TOPIC, TABLE_SCHEMAS

SCHEMAS = {
    **TABLE_SCHEMAS,
    INPUT_TOPIC: MESSAGE_SCHEMA,
    PROCESSED_TOPIC: MESSAGE_SCHEMA,
}

# Disable automatic broadcast joins and split any key that has more than one task's share of the rows.
LARGE_DATA_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(day: int, time_of_day: str = "00:00") -> datetime:
    """Return a UTC datetime in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02d}T{time_of_day}").replace(
        tzinfo=UTC
    )


def make_record(**overrides) -> dict:
    """Build a processed-topic record from valid defaults and the given overrides."""
    defaults = {
        "domain": "a.example",
        "created_at": at(9, "13:00"),
        "page_id": 1,
        "page_title": "Title",
        "user_is_bot": False,
        "user_id": 5,
        "user_text": "Ada",
    }
    return defaults | overrides


def make_event(**overrides) -> dict:
    """Build the raw event corresponding to ``make_record(**overrides)``."""
    fields = make_record(**overrides)
    return {
        "meta": {"domain": fields["domain"], "dt": fields["created_at"]},
        "page_id": fields["page_id"],
        "page_title": fields["page_title"],
        "performer": {
            name: fields[name] for name in ("user_is_bot", "user_id", "user_text")
        },
    }


def as_json(value: object) -> str:
    """Serialize a value to JSON, with datetimes in ISO 8601 format."""
    return json.dumps(value, ensure_ascii=False, default=datetime.isoformat)


def make_messages(
    *values: object, first_offset: int = 0, time: datetime = at(9, "14:00")
) -> list[tuple]:
    """Build message rows for one topic partition. Strings and bytes are sent as is, and dicts as JSON."""
    serialized = [
        as_json(value) if isinstance(value, dict) else value for value in values
    ]
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in serialized
    ]
    return [
        (time, 0, offset, value) for offset, value in enumerate(encoded, first_offset)
    ]


def make_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_records_df(
    spark: SparkSession, *values: object, **message_options
) -> DataFrame:
    """Build a DataFrame of records decoded from the given message values."""
    return decode_records(
        make_df(spark, MESSAGE_SCHEMA, make_messages(*values, **message_options))
    )


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write each table to the data folder ``folder`` as a Parquet file and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def write_stream_input(
    folder: Path, rows: Iterable[tuple | dict], schema: StructType = MESSAGE_SCHEMA
) -> str:
    """Atomically add a Parquet file of rows to a streaming source folder."""
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(schema, rows), folder / f".{name}")
    (folder / f".{name}").rename(folder / name)
    return str(folder)
