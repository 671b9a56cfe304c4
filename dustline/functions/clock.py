"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift timestamps that
fall into one of its daylight-saving gaps. These functions use plain intervals instead.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_ZONE = timezone(timedelta(hours=9))

# Timestamp formats for CSV fields, hourly file names and day folder names.
KEY_FORMATS = {
    "second": "yyyy-MM-dd HH:mm:ss",
    "hour": "yyyy-MM-dd_HH",
    "day": "yyyy-MM-dd",
}

# No valid timestamp precedes the origin, so truncating an interval from it always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_HOUR = 3_600_000_000


def feed_now() -> datetime:
    """Return the current time in the feed's time zone (UTC+9), truncated to the second."""
    return datetime.now(FEED_ZONE).replace(tzinfo=None, microsecond=0)


def wall_clock_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, first converting aware values to the feed's time zone."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(FEED_ZONE).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_hour_index(timestamp: Column) -> Column:
    """Return the hour index of ``timestamp``: the number of whole hours since the origin."""
    return (timestamp - F.expr(_ORIGIN)).cast("interval hour").cast("long")


def from_hour_index(hour_index: Column) -> Column:
    """Return the start of the hour for an index produced by ``to_hour_index``."""
    return F.expr(_ORIGIN) + hour_index.cast("interval hour")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return from_hour_index(to_hour_index(timestamp))


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    seconds = (timestamp - F.expr(_UNIX_EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end``, rounded down, so minus one minute gives -1."""
    micros = epoch_micros(end) - epoch_micros(start)
    floored_micros = micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))
    return F.call_function("div", floored_micros, F.lit(MICROS_PER_HOUR))


def as_instant(timestamp: Column) -> Column:
    """Interpret a wall-clock timestamp as a UTC instant. Watermarks accept only instants."""
    return F.timestamp_micros(epoch_micros(timestamp))


def as_wall_clock(instant: Column) -> Column:
    """Convert an instant to its UTC wall-clock timestamp; the inverse of ``as_instant``."""
    return F.expr(_UNIX_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        instant
    )


def format_time_key(timestamp: Column, unit: str) -> Column:
    """Format ``timestamp`` with the ``KEY_FORMATS`` pattern for ``unit``."""
    # date_format would convert through the session time zone; the CSV formatter does not.
    return F.to_csv(F.struct(timestamp), {"timestampNTZFormat": KEY_FORMATS[unit]})
