"""UTC calendar parts of an instant, whatever the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(length: timedelta) -> int:
    """Return a duration in microseconds, the resolution of a timestamp."""
    return length // timedelta(microseconds=1)


def time_bucket(instant: Column | str, length: timedelta) -> Column:
    """Number the slot that holds `instant`, counting slots of whole seconds from the epoch."""
    return floor(unix_seconds(instant) / length.total_seconds())


def time_bucket_start(instant: Column | str, length: timedelta) -> Column:
    """Return the instant at which the slot that holds `instant` begins."""
    return timestamp_micros(time_bucket(instant, length) * to_micros(length))


def utc_day(instant: Column | str = "created_at") -> Column:
    """Return the UTC date."""
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_week(instant: Column | str = "created_at") -> Column:
    """Return the Monday of the UTC week."""
    return trunc(utc_day(instant), "week")


def utc_month(instant: Column | str = "created_at") -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(instant), "month")


def utc_weekday(instant: Column | str = "created_at") -> Column:
    """Return the UTC weekday, from 1 for Monday to 7 for Sunday."""
    return weekday(utc_day(instant)) + 1


def utc_hour(instant: Column | str = "created_at") -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket(instant, HOUR), lit(24)).cast("int")


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the elapsed microseconds, which no daylight-saving change can distort."""
    return unix_micros(later) - unix_micros(earlier)
