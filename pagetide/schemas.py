"""Explicit schemas for all input data. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
BINARY = BinaryType()


def struct_of(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by ``fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


FEED_LINE_SCHEMA = struct_of(
    line_id=LONG, connection_id=LONG, received_at=TIMESTAMP, line_text=STRING
)

# A message's position in its topic. Sorting by these fields from left to right gives arrival order.
MESSAGE_METADATA_SCHEMA = struct_of(
    msg_time=TIMESTAMP, msg_partition=INT, msg_offset=LONG
)
MESSAGE_SCHEMA = struct_of(MESSAGE_METADATA_SCHEMA, msg_value=BINARY)

# The wire format of a page-creation event. Field order matches the feed.
RAW_EVENT_SCHEMA = struct_of(
    **{"$schema": STRING},
    meta=struct_of(
        uri=STRING,
        request_id=STRING,
        id=STRING,
        dt=STRING,
        domain=STRING,
        stream=STRING,
        topic=STRING,
        partition=INT,
        offset=LONG,
    ),
    database=STRING,
    page_id=LONG,
    page_title=STRING,
    page_namespace=INT,
    rev_id=LONG,
    rev_timestamp=STRING,
    rev_sha1=STRING,
    rev_minor_edit=BOOLEAN,
    rev_len=INT,
    rev_content_model=STRING,
    rev_content_format=STRING,
    performer=struct_of(
        user_text=STRING,
        user_groups=ArrayType(STRING),
        user_is_bot=BOOLEAN,
        user_id=LONG,
        user_registration_dt=STRING,
        user_edit_count=INT,
    ),
    page_is_redirect=BOOLEAN,
    comment=STRING,
    parsedcomment=STRING,
    dt=STRING,
    rev_slots=struct_of(
        main=struct_of(
            rev_slot_content_model=STRING,
            rev_slot_sha1=STRING,
            rev_slot_size=INT,
            rev_slot_origin_rev_id=LONG,
        )
    ),
)

# The seven event fields that the serving tables need, after type conversion. Ids are stored as strings.
RECORD_SCHEMA = struct_of(
    domain=STRING,
    page_id=STRING,
    created_at=TIMESTAMP,
    page_title=STRING,
    user_is_bot=BOOLEAN,
    user_id=STRING,
    user_text=STRING,
)

# The archived event fields used by analytics queries, with times parsed as timestamps.
PAGE_EVENT_SCHEMA = struct_of(
    event_id=STRING,
    domain=STRING,
    created_at=TIMESTAMP,
    page_id=LONG,
    page_title=STRING,
    page_namespace=INT,
    page_is_redirect=BOOLEAN,
    rev_id=LONG,
    rev_sha1=STRING,
    rev_len=INT,
    rev_minor_edit=BOOLEAN,
    rev_content_model=STRING,
    rev_comment=STRING,
    performer=struct_of(
        user_text=STRING,
        user_groups=ArrayType(STRING),
        user_is_bot=BOOLEAN,
        user_id=LONG,
        user_registration_dt=TIMESTAMP,
        user_edit_count=INT,
    ),
)

# Client request logs: point lookups, and time ranges for the active users report.
LOOKUP_REQUEST_SCHEMA = struct_of(
    request_id=LONG, requested_at=TIMESTAMP, lookup_by=STRING, lookup_value=STRING
)
RANGE_REQUEST_SCHEMA = struct_of(
    range_id=LONG, start_date=TIMESTAMP, end_date=TIMESTAMP
)
