"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc``, ``unix_micros`` and ``timestamp_diff`` convert a ``timestamp_ntz`` using the
session time zone, which shifts values around daylight-saving transitions. These expressions do not.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    seconds, remainder = divmod(duration, SECOND)
    return F.expr(f"INTERVAL '{seconds}.{remainder.microseconds:06d}' SECOND")


def elapsed(start: Column, end: Column, unit: timedelta = SECOND) -> Column:
    """Return the number of whole units from ``start`` to ``end``, rounded towards zero."""
    return F.call_function("div", end - start, interval(unit))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, for use in window range frames."""
    return elapsed(F.expr(_EPOCH), timestamp, MICROSECOND)


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size, epoch-aligned bucket that contains ``timestamp``."""
    return time_bucket_from_micros(epoch_micros(timestamp), bucket_size)


def time_bucket_from_micros(timestamp_us: Column, bucket_size: timedelta) -> Column:
    """Return the :func:`time_bucket` index for a timestamp given in epoch microseconds."""
    bucket_size_us = F.lit(bucket_size // MICROSECOND)
    return F.call_function(
        "div", timestamp_us - F.pmod(timestamp_us, bucket_size_us), bucket_size_us
    )


def time_bucket_start(bucket: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return F.expr(_EPOCH) + interval(bucket_size) * bucket


def date_of(timestamp: Column | str = "observed_at") -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(timestamp)


def start_of_month(timestamp: Column | str = "observed_at") -> Column:
    """Return the first day of the month for a timestamp or date."""
    return F.trunc(date_of(timestamp), "month")


def start_of_day(day: Column) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return day.cast("timestamp_ntz")
