"""Conversions between UTC timestamps and epoch seconds, independent of the session time zone.

Operators represent times as integer epoch seconds in columns suffixed with ``_s`` and convert them
to timestamps only for output. Column arguments accept either a Column or a column name.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = datetime(1970, 1, 1)
_YEAR_ONE_TO_EPOCH = int((_EPOCH - datetime.min).total_seconds())

# Matches integers with an absolute value below 10^10. Larger values are milliseconds or invalid.
_EPOCH_SECONDS_PATTERN = r"\A[+-]?0*[0-9]{1,10}\z"


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC ``TIMESTAMP_NTZ`` literal, treating naive values as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch seconds, rounding down.

    Measuring from year one keeps the interval positive, so times before 1970 also round down.
    """
    since_year_one = _to_column(timestamp) - timestamp_literal(datetime.min)
    return since_year_one.cast("bigint") - _YEAR_ONE_TO_EPOCH


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds."""
    since_epoch = _to_column(timestamp) - timestamp_literal(_EPOCH)
    return (since_epoch.cast("decimal(18, 6)") * 10**6).cast("bigint")


def from_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_add("SECOND", seconds, timestamp_literal(_EPOCH))


def from_millis(milliseconds: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return F.timestamp_add("MILLISECOND", milliseconds, timestamp_literal(_EPOCH))


def floor_to_window(seconds: Column | str, window_seconds: int) -> Column:
    """Round epoch seconds down to the start of their epoch-aligned tumbling window."""
    if window_seconds <= 0:
        raise ValueError(
            f"a window must last at least one second, not {window_seconds}"
        )
    seconds = _to_column(seconds)
    return seconds - F.pmod(seconds, F.lit(window_seconds))


def parse_seconds(text: Column | str) -> Column:
    """Parse epoch seconds, including zero and negative values, or return null if invalid."""
    text = _to_column(text)
    return F.when(text.rlike(_EPOCH_SECONDS_PATTERN), text.try_cast("bigint"))


def day_of(seconds: int) -> date:
    """Convert epoch seconds to a UTC date."""
    return (_EPOCH + timedelta(seconds=seconds)).date()
