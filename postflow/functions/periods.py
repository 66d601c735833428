"""UTC calendar periods, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

PERIODS = ("year", "month", "week", "day")


def time_bucket_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's ``duration``-sized bucket since the Unix epoch."""
    return floor(unix_seconds(timestamp) / int(duration.total_seconds()))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket_index(timestamp, timedelta(hours=1)) * 3600)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        time_bucket_index(timestamp, timedelta(days=1)).cast("int")
    )


def truncate_date(day: Column, period: str) -> Column:
    """Truncate ``day`` to the start of its year, month, week (Monday) or day."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return day if period == "day" else trunc(day, period)


def period_start(timestamp: Column | str, period: str) -> Column:
    """Return the first day of the UTC period containing the timestamp."""
    return truncate_date(utc_date(timestamp), period)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on ``day``. Filters on it are pushed down to the Parquet scan."""
    return datetime.combine(day, time.min, UTC)
