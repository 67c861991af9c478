"""Feature expressions shared by several models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions.times import MINUTE, floor_timestamp, hour_of_day

_BURST_SLOT = 10 * MINUTE


def creator_key() -> Column:
    """Return the key that groups events by creator: the user id, falling back to the user name, then the event id."""
    prefixed_keys = [
        F.concat(F.lit(f"{name}:"), F.col(name).cast("string"))
        for name in ("user_id", "user_text", "event_id")
    ]
    return F.coalesce(*prefixed_keys).alias("creator")


def burst_slot() -> Column:
    """Return the start of an event's ten-minute slot in epoch seconds, or 0 if its timestamp is null."""
    return F.coalesce(
        F.unix_seconds(floor_timestamp("created_at", _BURST_SLOT)), F.lit(0)
    ).alias("slot")


def safe_log1p(value: Column) -> Column:
    """Return ``log(1 + value)``, or null if ``value`` is null or negative."""
    return F.when(value >= 0, F.log1p(value))


def hour_angle(timestamp: Column | str) -> Column:
    """Return the UTC hour in radians, for a cyclical encoding that keeps the hours around midnight adjacent."""
    return hour_of_day(timestamp) * (2 * math.pi / 24)
