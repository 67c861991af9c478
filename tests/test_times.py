"""Test timestamp parsing, UTC hour and date functions, and report windows."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from pagetide.functions.periods import Period, report_hours_covering
from pagetide.functions.times import (
    format_hour,
    to_utc_date,
    format_date_hour,
    truncate_to_hour,
    parse_time,
)
from pagetide.schemas import STRING, TIMESTAMP, struct_of
from tests.builders import at, make_df
from tests.comparing import assert_same_rows, collect_rows

TIMESTAMP_PARSE_CASES = {
    "2025-03-09T12:00:00Z": at(9, "12:00"),
    "2025-03-09 12:00:00": at(9, "12:00"),
    "2025-03-09T12:00": at(9, "12:00"),
    "2025-03-09T12:00+02:00": at(9, "10:00"),
    "2025-03-09T12:00:00+0230": at(9, "09:30"),
    "2025-03-09T23:00:00-02": at(10, "01:00"),
    "2025-03-09T12:00:00.123999999Z": at(9, "12:00:00.123"),
    "1969-12-31T23:59:59.9995Z": datetime.fromisoformat("1969-12-31T23:59:59.999Z"),
    "2025-02-30T12:00:00Z": None,
    "2025-03-09T25:00:00Z": None,
    "2025-03-09T12:00:00Z ": None,
    "2025": None,
    "12:00:00": None,
    "now": None,
    "": None,
    None: None,
}


def test_parse_time_is_strict_and_truncates_to_milliseconds(spark):
    df = make_df(
        spark, struct_of(text=STRING), [(text,) for text in TIMESTAMP_PARSE_CASES]
    )
    assert (
        dict(collect_rows(df.select("text", parse_time(F.col("text")))))
        == TIMESTAMP_PARSE_CASES
    )


def test_hour_and_date_functions_use_utc(spark):
    before_epoch = datetime.fromisoformat("1969-12-31T23:59:59.5Z")
    df = make_df(
        spark, struct_of(t=TIMESTAMP), [(at(9, "23:45"),), (before_epoch,), (None,)]
    )
    assert_same_rows(
        df.select(
            truncate_to_hour("t"),
            to_utc_date("t"),
            format_hour("t"),
            format_date_hour("t"),
        ),
        [
            (at(9, "23:00"), date(2025, 3, 9), "23:00", "2025-03-09 23:00:00"),
            (
                datetime.fromisoformat("1969-12-31T23:00Z"),
                date(1969, 12, 31),
                "23:00",
                "1969-12-31 23:00:00",
            ),
            (None, None, None, None),
        ],
    )


def test_report_windows():
    assert Period.look_back(at(9, "17:32"), clock_offset_hours=2) == Period(
        at(9, "12:32"), at(9, "18:32")
    )
    assert Period.look_back(datetime(2025, 3, 9, 3)) == Period(
        at(8, "20:00"), at(9, "02:00")
    )
    half_hour_offset_time = at(9, "19:32").astimezone(
        timezone(timedelta(hours=5, minutes=30))
    )
    assert Period.whole_hours_back(half_hour_offset_time) == Period(
        at(9, "12:00"), at(9, "18:00")
    )


def test_only_closed_range_includes_upper_bound(spark):
    df = make_df(
        spark,
        struct_of(created_at=TIMESTAMP),
        [(at(4, "23:59:59.999"),), (at(5),), (at(6),), (None,)],
    )
    assert_same_rows(Period.of_day(date(2025, 3, 5)).select(df), [(at(5),)])
    assert_same_rows(Period.between(at(5), at(6)).select(df), [(at(5),), (at(6),)])
    assert_same_rows(Period.between(at(6), at(5)).select(df), [])


def test_report_hours_covering_matches_windows_containing_hour(spark):
    noon = at(9, "12:00")
    report_hours = [at(9) + timedelta(hours=n) for n in range(24)]
    windows = {hour: Period.whole_hours_back(hour) for hour in report_hours}
    expected = [
        (hour,) for hour, window in windows.items() if window.start <= noon < window.end
    ]
    assert_same_rows(
        spark.range(1).select(F.explode(report_hours_covering(F.lit(noon)))), expected
    )
