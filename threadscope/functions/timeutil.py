"""Calendar buckets computed from epoch microseconds.

These do not depend on the session time zone: a UTC day or hour is derived
from the instant itself.
"""

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_day_of_epoch_seconds(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def truncate_micros(ts: Column, step_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``step_micros`` holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step_micros) * step_micros)


def utc_hour_start(ts: Column) -> Column:
    return truncate_micros(ts, MICROS_PER_HOUR)


def batch_id_of(ts: Column, seconds: int = 30) -> Column:
    """Number of the ``seconds``-long epoch window holding ``ts``."""
    return F.floor(F.unix_micros(ts) / (seconds * MICROS_PER_SECOND)).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / MICROS_PER_SECOND
