"""Tests for decoding feed lines and message bytes into typed rows. All malformed inputs are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.decoding.events import (
    decode_event_records,
    decode_full_events,
    select_non_objects,
    parse_with_full_schema,
    flatten_to_record_messages,
    with_rejection_reason,
)
from pagetide.decoding.feed import (
    DROPPED,
    IGNORED,
    INVALID,
    PUBLISHED,
    classify_lines,
    classify_payloads,
    to_publishable_messages,
)
from pagetide.decoding.records import decode_records
from pagetide.functions.json_text import with_parsed_json
from pagetide.schemas import (
    FEED_LINE_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    STRING,
    struct_of,
)
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    as_json,
    at,
    make_event,
    make_df,
    make_messages,
    make_record,
    make_records_df,
)
from tests.comparing import assert_same_rows, collect_rows

LINE_KINDS = {
    "": IGNORED,
    ":ok": IGNORED,
    "event: message": IGNORED,
    'data:{"a":1}': IGNORED,
    ' data: {"a":1}': IGNORED,
    'DATA: {"a":1}': IGNORED,
    "data: ": INVALID,
    "data: oops": INVALID,
    'data: {"a":1': INVALID,
    'data: {"a":1} x': INVALID,
    'data: {"a":1},{"a":2}': INVALID,
    'data: {"a":1,}': INVALID,
    "data: {'a':1}": INVALID,
    "data: NaN": INVALID,
    "data: 00": INVALID,
    'data: {"a":1}],"more":[2': INVALID,
    'data: {"a":1}],"closed":true}': INVALID,
    "data: null": DROPPED,
    "data: false": DROPPED,
    "data: -0.0e7": DROPPED,
    'data: ""': DROPPED,
    "data:  [ ] ": DROPPED,
    "data: {\t}": DROPPED,
    "data: true": PUBLISHED,
    "data: 0.5": PUBLISHED,
    'data: " "': PUBLISHED,
    "data: [0]": PUBLISHED,
    'data: {"meta":7}': PUBLISHED,
}

INVALID_MESSAGE_CASES = [
    (None, "empty"),
    (b"", "empty"),
    (b" ", "malformed"),
    (b'{"page_title":"\xff"}', "malformed"),
    (as_json(make_event())[:-1], "malformed"),
    ("null", "not_object"),
    (f"[{as_json(make_event())}]", "not_object"),
    (make_event(page_id="1"), "wrong_type"),
    (make_event(page_id=""), "wrong_type"),
    (make_event(page_id=1.5), "wrong_type"),
    (make_event(page_id=2**63), "wrong_type"),
    (make_event(page_id=None, user_id=[5]), "wrong_type"),
    (make_event(user_is_bot="true"), "wrong_type"),
    (make_event(user_is_bot=0), "wrong_type"),
    ({}, "no_page_id"),
    (make_event(page_id=None, domain=None), "no_page_id"),
    (make_event() | {"meta": "a.example"}, "no_domain"),
    (make_event(created_at=None), "bad_time"),
    (make_event(created_at="2025"), "bad_time"),
    (make_event(page_id=2**63 - 1, user_id=None, user_is_bot=None), None),
    (make_event() | {"performer": "Ada", "rev_len": "long", "extra": 1}, None),
]

json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab"\\{}[],: é\n'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), children),
    max_leaves=6,
)


@st.composite
def sound_or_damaged_json(draw) -> str:
    text = json.dumps(draw(json_values))
    start, end = sorted(draw(st.integers(0, len(text))) for _ in range(2))
    return draw(
        st.sampled_from(
            [text, text[:start] + draw(st.text('{}[],:"0 ', max_size=2)) + text[end:]]
        )
    )


def is_valid_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


@given(texts=st.lists(sound_or_damaged_json(), min_size=60, max_size=60))
@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
def test_json_validation_matches_stdlib_parser(spark, texts):
    texts_df = make_df(spark, struct_of(text=STRING), [(text,) for text in texts])
    parsed_df = with_parsed_json(
        texts_df, F.col("text"), struct_of(a=LONG, b=struct_of(c=STRING))
    )
    assert_same_rows(
        parsed_df.select("text", "is_json"),
        [(text, is_valid_json(text)) for text in texts],
    )


def test_feed_lines_are_classified_by_kind(spark):
    lines_df = make_df(
        spark, FEED_LINE_SCHEMA, [{"line_text": text} for text in LINE_KINDS]
    )
    assert (
        dict(collect_rows(classify_lines(lines_df).select("line_text", "kind")))
        == LINE_KINDS
    )


def test_payload_is_published_unchanged(spark):
    lines_df = make_df(
        spark,
        FEED_LINE_SCHEMA,
        [(7, 1, at(9), 'data:  {"é" : 1.50} '), (8, 1, at(9), "data: {}")],
    )
    assert_same_rows(
        to_publishable_messages(classify_payloads(lines_df)),
        [(at(9), 0, 7, ' {"é" : 1.50} '.encode())],
    )


def test_flattened_records_preserve_order_and_omit_nulls(spark):
    payloads = [
        make_event(page_id=2**40, page_title='"é"\\\t/😀', created_at="whenever"),
        make_event() | {"meta": None},
        "oops",
        None,
    ]
    values_df = flatten_to_record_messages(
        make_df(spark, MESSAGE_SCHEMA, make_messages(*payloads))
    ).select(F.col("msg_value").cast("string"))
    assert [value for (value,) in collect_rows(values_df)] == [
        r'{"domain":"a.example","created_at":"whenever","page_id":1099511627776,"page_title":"\"é\"\\\t/😀",'
        '"user_is_bot":false,"user_id":5,"user_text":"Ada"}',
        '{"page_id":1,"page_title":"Title","user_is_bot":false,"user_id":5,"user_text":"Ada"}',
        "{}",
        "{}",
    ]


def test_scalar_type_mismatch_nulls_only_affected_field(spark):
    mistyped_values = [
        "9",
        "",
        1.5,
        2**70,
        [9],
        [],
        [{"user_text": "Eve"}],
        {"page_title": "Other", "user_text": "Eve"},
    ]
    events = [
        make_event(page_id=value, user_is_bot=value, user_id=value, page_title=1984)
        for value in mistyped_values
    ]
    assert_same_rows(
        decode_event_records(
            make_df(spark, MESSAGE_SCHEMA, make_messages(*events))
        ).select(RECORD_SCHEMA.names),
        [("a.example", None, at(9, "13:00"), "1984", None, None, "Ada")] * len(events),
    )


def test_struct_or_array_type_mismatch_nulls_only_affected_field(spark):
    events = [
        {
            "meta": [{"domain": "x"}],
            "page_id": 1,
            "performer": {"user_groups": {"user_id": 9}, "user_id": 5},
        },
        {"meta": "x", "page_id": 1, "performer": {"user_groups": "bot", "user_id": 5}},
        {"meta": [], "page_id": 1, "performer": {"user_groups": 7, "user_id": 5}},
    ]
    decoded_df = decode_full_events(
        make_df(spark, MESSAGE_SCHEMA, make_messages(*events))
    )
    assert_same_rows(
        decoded_df.select(
            "meta", "page_id", "performer.user_groups", "performer.user_id"
        ),
        [(None, 1, None, 5)] * 3,
    )


def test_invalid_message_gets_first_matching_rejection_reason(spark):
    validated_df = with_rejection_reason(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            make_messages(*[value for value, _ in INVALID_MESSAGE_CASES]),
        )
    )
    assert_same_rows(
        validated_df.select("msg_offset", "reason"),
        [(offset, reason) for offset, (_, reason) in enumerate(INVALID_MESSAGE_CASES)],
    )


def test_each_message_is_either_archived_or_quarantined(spark):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        make_messages(*[value for value, _ in INVALID_MESSAGE_CASES]),
    )
    routed_df = (
        decode_full_events(messages_df)
        .select("msg_offset")
        .union(
            select_non_objects(parse_with_full_schema(messages_df)).select("msg_offset")
        )
    )
    assert_same_rows(routed_df, messages_df.select("msg_offset"))


def test_record_fields_are_parsed_as_strings_before_type_conversion(spark):
    decoded_df = make_records_df(
        spark,
        make_record(),
        make_record(
            page_id="1",
            user_id="5",
            user_is_bot="false",
            created_at="2025-03-09T15:00:00.0004+02:00",
            extra=[],
        ),
        make_record(page_id="01", user_is_bot="no", created_at="noon", domain=""),
        "[]",
    )
    valid_row = (True, "a.example", "1", at(9, "13:00"), "Title", False, "5", "Ada")
    assert_same_rows(
        decoded_df.select("is_object", *RECORD_SCHEMA.names),
        [
            valid_row,
            valid_row,
            (True, "", "01", None, "Title", None, "5", "Ada"),
            (False, *[None] * 7),
        ],
    )


def test_direct_decoding_matches_decoding_after_flattening(spark):
    raw_df = make_df(spark, MESSAGE_SCHEMA, generate_edge_case_tables()["input_topic"])
    columns = ["msg_partition", "msg_offset", *RECORD_SCHEMA.names]
    assert_same_rows(
        decode_event_records(raw_df).select(columns),
        decode_records(flatten_to_record_messages(raw_df)).select(columns),
    )
