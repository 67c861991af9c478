"""Example values used as default query parameters."""

from datetime import UTC, date, datetime, timedelta

REQUEST_TIME = datetime(2025, 3, 9, 17, 32, tzinfo=UTC)
CLOCK_OFFSET_HOURS = 2
NOW = REQUEST_TIME + timedelta(hours=CLOCK_OFFSET_HOURS)
LEADERBOARD_SIZE = 20

RANGE_START = datetime(2025, 3, 5, tzinfo=UTC)
RANGE_END = datetime(2025, 3, 8, tzinfo=UTC)

USER_ID = "7001"
DOMAIN = "media.lorevane.example"
PAGE_ID = "4242"

COMPACT_BEFORE = datetime(2025, 3, 8, tzinfo=UTC)
REPAIR_DAY = date(2025, 3, 6)
STOP_AT = datetime(2025, 3, 6, 12, tzinfo=UTC)
RUN_SPLITS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (5, 7, 9))
EXPIRE_BEFORE = datetime(2025, 3, 7, tzinfo=UTC)

TRAIN_BEFORE = datetime(2025, 3, 8, tzinfo=UTC)
FORECAST_DAY = date(2025, 3, 9)
