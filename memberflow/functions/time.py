"""Helpers for local dates and arrival-time slots, independent of the session time zone."""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_millis,
    unix_seconds,
)

DEFAULT_ZONE = "Asia/Shanghai"

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Device timestamps are valid from 1970 through 2099; values sent in milliseconds exceed this range.
LAST_VALID_SECOND = 4_102_444_799

# Arrival time is bucketed into slots of this length; the messages in one slot form a batch.
SLOT_SECONDS = 5

# Daily totals are considered final this long after the start of the local day.
SETTLE_SECONDS = 48 * HOUR_SECONDS


def is_valid_time(epoch_seconds: Column) -> Column:
    return epoch_seconds.between(0, LAST_VALID_SECOND)


def local_day(timestamp: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return the calendar date of a timestamp in `zone`."""
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, zone))
    return date_from_unix_date(floor(local_seconds / DAY_SECONDS))


def event_day(epoch_seconds: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Convert epoch seconds to a calendar date in `zone`."""
    return local_day(timestamp_seconds(epoch_seconds), zone)


def day_start(day: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Return the timestamp of local midnight at the start of a date."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS), zone
    )


def day_age_ms(day: Column | str, now: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return the milliseconds from the start of a date to `now`; negative for future dates."""
    return unix_millis(now) - unix_millis(day_start(day, zone))


def is_settled(day: Column | str, now: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Check whether a date started at least 48 hours before `now`."""
    return day_age_ms(day, now, zone) >= SETTLE_SECONDS * 1000


def arrival_slot(timestamp: Column | str, slot_seconds: int = SLOT_SECONDS) -> Column:
    """Return the index of the epoch-aligned slot that contains a timestamp."""
    return floor(unix_seconds(timestamp) / slot_seconds)


def day_start_epoch_seconds(day: date, zone: str = DEFAULT_ZONE) -> int:
    """Return the start of a date in `zone` as epoch seconds."""
    return int(datetime.combine(day, time(), ZoneInfo(zone)).timestamp())
