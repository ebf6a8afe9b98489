"""Strict timestamp parsing and UTC windows. Durations are integer microseconds; windows align to the Unix epoch."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel that is later than any real timestamp.
NEVER = 2**62

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?Z?\z"
_SQL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _parse_utc_timestamp(text: Column, pattern: str) -> Column:
    utc_text = F.concat(F.rtrim(text, F.lit("Z")), F.lit("Z"))
    return F.when(text.rlike(pattern), utc_text.try_cast("timestamp"))


def valid_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction][Z]`` as UTC, truncated to microseconds. Return null for other input."""
    return _parse_utc_timestamp(text, _ISO_TIMESTAMP_PATTERN)


def parse_sql_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC. Return null for other input."""
    return _parse_utc_timestamp(text, _SQL_TIMESTAMP_PATTERN)


def floor_to(value: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def period_start(time: Column, window_micros: int) -> Column:
    """Return the start of the tumbling window of length ``window_micros`` that contains ``time``."""
    return F.timestamp_micros(floor_to(F.unix_micros(time), window_micros))


def add_micros(time: Column, duration: int) -> Column:
    """Add ``duration`` microseconds to ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + duration)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(time: Column) -> Column:
    """Return the UTC calendar date of ``time``."""
    return F.date_from_unix_date((floor_to(F.unix_micros(time), DAY) / DAY).cast("int"))
