"""Time arithmetic on timestamps without a time zone.

All timestamps are in UTC and stored as ``timestamp_ntz``. Nothing here depends on the session
time zone, so a record's date is the one written in it, on any cluster.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp format of charging records.
RECORD_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"

# Using the earliest date as the origin keeps offsets non-negative, so truncation rounds down.
_ORIGIN = datetime.min


def parse_record_time(text: Column) -> Column:
    """Parse a charging record's timestamp; null unless it is valid and in the exact format."""
    # The cast validates digits and dates but accepts short fields, padding and the year 0000.
    # Checking a few bytes rejects those at a fraction of the cost of a regular expression.
    raw = text.cast("binary")
    width = len(RECORD_TIME_FORMAT)
    matches_format = (
        (F.length(raw) == width)
        & (text >= "0001")
        & raw.substr(width, 1).between(b"0", b"9")
    )
    for position, char in enumerate(RECORD_TIME_FORMAT, start=1):
        if not char.isalpha():
            matches_format &= raw.substr(position, 1) == char.encode()
    return F.when(
        matches_format,
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"),
    )


def format_time(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp. Unlike ``date_format``, this ignores the session zone's DST gaps."""
    return F.to_csv(F.struct(timestamp), {"timestampNTZFormat": pattern})


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return F.expr("INTERVAL '1' SECOND") * seconds


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01; see :func:`from_seconds`."""
    return (timestamp - timestamp_ntz_literal(_ORIGIN)).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    """Convert a :func:`to_seconds` value back to a timestamp."""
    return timestamp_ntz_literal(_ORIGIN) + seconds_interval(seconds)


def period_number(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the clock-aligned period containing a :func:`to_seconds` value."""
    return F.call_function("div", seconds, F.lit(period_seconds))


def floor_time(timestamp: Column, period_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its clock-aligned period."""
    return from_seconds(
        period_number(to_seconds(timestamp), period_seconds) * period_seconds
    )


def periods_of_day(day: Column, period_seconds: int) -> Column:
    """Return an array of the start times of all periods in a calendar day."""
    offsets = F.sequence(F.lit(0), F.lit(DAY - period_seconds), F.lit(period_seconds))
    return F.transform(
        offsets, lambda offset: day.cast("timestamp_ntz") + seconds_interval(offset)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return (seconds_between(start, end) * 1_000_000).cast("bigint")
