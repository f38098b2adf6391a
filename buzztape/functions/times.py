"""Date and TIMESTAMP_NTZ helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    regexp_replace,
    rint,
    substring,
    timestamp_add,
    to_date,
    translate,
    trunc,
    when,
)

EPOCH = datetime(1970, 1, 1)

# Stored "local" times use a fixed UTC-8 offset, with no daylight saving time.
LOCAL_OFFSET = timedelta(hours=-8)

# Unix seconds for years 1 to 9999. Any other value, including NaN, is invalid.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


def timestamp_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    """Extract the date from a timestamp."""
    return to_date(timestamp)


def is_on_date(timestamp: Column, day: date) -> Column:
    """Check whether a timestamp falls on `day`, using a range to allow predicate pushdown."""
    start = start_of_day(day)
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(start + timedelta(days=1))
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def leading_date(text: Column) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    is_well_formed = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(is_well_formed, substring(text, 1, 10).try_cast("date"))


def epoch_to_utc(epoch_seconds: Column) -> Column:
    """Convert Unix seconds to a UTC timestamp."""
    micros = when(
        epoch_seconds.between(*_EPOCH_SECONDS_RANGE), rint(epoch_seconds * 1e6)
    )
    return timestamp_add(
        "MICROSECOND", micros.try_cast("long"), timestamp_literal(EPOCH)
    )


def local_time(epoch_seconds: Column) -> Column:
    """Convert Unix seconds to a local timestamp."""
    return epoch_to_utc(epoch_seconds + LOCAL_OFFSET.total_seconds())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    seconds = floor(seconds_between(timestamp_literal(EPOCH), timestamp)).cast("long")
    return floor(seconds / duration.total_seconds())


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return substring(timestamp.cast("string"), 1, 19)


def format_path_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd-HH-mm-ss', which is a valid name on any file system."""
    return translate(format_timestamp(timestamp), " :", "--")


def format_message_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as 'MM/dd/yyyy HH:mm:ss'."""
    return regexp_replace(
        format_timestamp(timestamp), r"\A(\d+)-(\d+)-(\d+)", "$2/$3/$1"
    )
