"""TIMESTAMP_NTZ expressions that are independent of the session time zone.

Many Spark functions implicitly convert TIMESTAMP_NTZ values through the session time zone, which
shifts timestamps that fall into a daylight saving gap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)
# Spark drops events at or before its initial watermark, 1970. Shift by whole days to align windows.
_INSTANT_SHIFT = timedelta(days=1_000_000)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a Python datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_micros(ts: Column) -> Column:
    """Return microseconds since the epoch, without time zone conversion."""
    return (
        (ts - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_ntz_literal(_EPOCH))


def to_instant(ts: Column) -> Column:
    """Convert TIMESTAMP_NTZ to a shifted TIMESTAMP for watermarking; `from_instant` reverses it."""
    return F.timestamp_micros(to_micros(ts) + timedelta_to_micros(_INSTANT_SHIFT))


def from_instant(instant: Column) -> Column:
    return from_micros(F.unix_micros(instant) - timedelta_to_micros(_INSTANT_SHIFT))


def truncate_to_week(ts: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(ts.cast("date"), "week")


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a timestamp in the exact format yyyy-MM-dd HH:mm:ss, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
