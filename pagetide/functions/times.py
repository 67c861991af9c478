"""Timestamp expressions. All use UTC, regardless of the session or system time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex fragments for an ISO 8601 timestamp.
_UP_TO_MINUTES = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, which round-trip through Python without loss."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, truncated to milliseconds. Return null for any other input.

    A plain cast would also accept a bare year or a time of day, and would use the session time zone
    when none is given, so the string is validated and normalized first.
    """
    zone_after_minutes = F.coalesce(
        F.nullif(F.substr(text, F.lit(17)), F.lit("")), F.lit("Z")
    )
    normalized = (
        F.when(text.rlike(rf"{_UP_TO_MINUTES}{_SECONDS}{_ZONE}\z"), text)
        .when(text.rlike(rf"{_UP_TO_MINUTES}{_SECONDS}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"{_UP_TO_MINUTES}{_ZONE}?\z"),
            F.concat(F.substring(text, 1, 16), F.lit(":00"), zone_after_minutes),
        )
    )
    return F.date_trunc("millisecond", normalized.try_cast("timestamp"))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the Unix epoch."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(int(interval.total_seconds())))
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return floor_timestamp(timestamp, HOUR)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour as an integer from 0 to 23."""
    return F.pmod(
        F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds()), F.lit(24)
    ).cast("int")


def format_hour(timestamp: Column | str) -> Column:
    """Format the UTC hour as ``HH:00``."""
    return F.concat(F.lpad(hour_of_day(timestamp).cast("string"), 2, "0"), F.lit(":00"))


def format_date_hour(timestamp: Column | str) -> Column:
    """Format the UTC date and hour as ``YYYY-MM-DD HH:00:00``."""
    return F.concat(
        to_utc_date(timestamp).cast("string"),
        F.lit(" "),
        format_hour(timestamp),
        F.lit(":00"),
    )
