"""Arithmetic on UTC timestamps, where a day is always 24 hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# 0001-01-01T00:00:00Z, the earliest timestamp in Spark SQL's range.
EARLIEST_MICROS = -719_162 * MICROS_PER_DAY


def days_before(timestamp: Column | str, days: Column | str) -> Column:
    """Subtract whole days from a timestamp, clamping to the earliest supported timestamp."""
    micros = F.unix_micros(timestamp)
    shifted_micros = F.try_subtract(micros, F.try_multiply(days, F.lit(MICROS_PER_DAY)))
    clamped = F.timestamp_micros(F.greatest(shifted_micros, F.lit(EARLIEST_MICROS)))
    return F.when(micros.isNotNull(), clamped)


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to milliseconds, the precision of the source's cursor."""
    return F.date_trunc("millisecond", timestamp)


def format_cursor(timestamp: Column | str) -> Column:
    """Format a timestamp as a cursor for source requests, e.g. `2025-01-31T08:05:00.120Z`."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO 8601, e.g. `2025-01-31T08:05:00Z`, with six fractional digits if nonzero."""
    text = F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.replace(text, F.lit(".000000Z"), F.lit("Z"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_SECOND))


def ceil_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to a later `end`, rounded up."""
    adjusted_micros = micros_between(start, end) + (MICROS_PER_DAY - 1)
    return F.call_function("div", adjusted_micros, F.lit(MICROS_PER_DAY))
