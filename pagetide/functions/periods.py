"""Creation-time ranges and the lookback window shared by the reports."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import DAY, HOUR, as_utc

# Partition column of date-partitioned tables, holding the UTC date of created_at.
DAY_COLUMN = "created_date"

# Reports cover six hours and exclude the most recent hour to allow for late-arriving records.
REPORT_SPAN = 6 * HOUR
REPORT_DELAY = HOUR


@dataclass(frozen=True)
class Period:
    """A UTC creation-time range from ``start`` to ``end``. The end is exclusive by default."""

    start: datetime
    end: datetime
    includes_end: bool = False

    @classmethod
    def between(cls, start: datetime, end: datetime) -> "Period":
        """Return a period with both bounds inclusive."""
        return cls(as_utc(start), as_utc(end), includes_end=True)

    @classmethod
    def of_day(cls, day: date) -> "Period":
        """Return the period covering one UTC day."""
        midnight = datetime.combine(day, time(), UTC)
        return cls(midnight, midnight + DAY)

    @classmethod
    def look_back(
        cls,
        request_time: datetime,
        clock_offset_hours: float = 0,
        aligned: bool = False,
    ) -> "Period":
        """Return the report window for ``request_time`` shifted forward by ``clock_offset_hours``.

        If ``aligned``, the bounds are truncated to the hour: at 19:32 the window is 12:00 to 18:00.
        """
        end = as_utc(request_time) + clock_offset_hours * HOUR - REPORT_DELAY
        if aligned:
            end = end.replace(minute=0, second=0, microsecond=0)
        return cls(end - REPORT_SPAN, end)

    @classmethod
    def whole_hours_back(cls, now: datetime) -> "Period":
        """Return the hour-aligned report window with no clock offset."""
        return cls.look_back(now, aligned=True)

    def select(self, df: DataFrame, time_column: str = "created_at") -> DataFrame:
        """Filter to rows within the period, with partition pruning for date-partitioned tables."""
        timestamp = F.col(time_column)
        before_end = (
            timestamp <= self.end if self.includes_end else timestamp < self.end
        )
        if DAY_COLUMN in df.columns:
            inclusive_end = (
                self.end if self.includes_end else self.end - datetime.resolution
            )
            df = df.filter(
                F.col(DAY_COLUMN).between(self.start.date(), inclusive_end.date())
            )
        return df.filter((timestamp >= self.start) & before_end)


def report_hours_covering(hour_start: Column) -> Column:
    """Return an array of the hourly report times whose windows include the hour beginning at ``hour_start``."""
    first_report_hour = hour_start + REPORT_DELAY + HOUR
    return F.array(
        *[first_report_hour + offset * HOUR for offset in range(REPORT_SPAN // HOUR)]
    )
