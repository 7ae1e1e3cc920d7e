"""Date and time helpers. Timestamps are truncated in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def decade(name: str) -> Column:
    """Round the named year column down to the start of its decade."""
    return F.col(name) - F.pmod(name, F.lit(10))
