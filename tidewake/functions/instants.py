"""Timestamp and UTC date helpers that are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_millis,
    trunc,
    unix_seconds,
)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return duration_ms(timestamp - _EPOCH)


def duration_ms(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def micros_to_datetime(micros: int | None) -> datetime | None:
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def from_epoch_ms(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp using integer arithmetic, as division can be off by a microsecond."""
    return timestamp_millis(millis)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return truncate_to_month(utc_day(timestamp))


def truncate_to_month(day: Column | str) -> Column:
    return trunc(day, "month")
