"""Time arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketrail.errors import SettingError

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Micro-batch trigger interval of the CDC streaming job.
BATCH_SECONDS = 10

# About 285,000 years. This is slightly below the timestamp limit, so an extreme commit time cannot
# overflow and fail the stream when a window duration is added to it.
_MAX_MILLIS = 9 * 10**15

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def instant(moment: str | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal from an ISO string or ``datetime``. Naive values are treated as UTC."""
    try:
        parsed = datetime.fromisoformat(str(moment))
    except ValueError:
        raise SettingError(
            f"{moment!r} is no time like '2025-03-01' or '2025-03-01 18:30'"
        ) from None
    if parsed.tzinfo:
        parsed = parsed.astimezone(UTC).replace(tzinfo=None)
    return F.lit(str(parsed)).cast("timestamp_ntz")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return F.when(
        millis.between(-_MAX_MILLIS, _MAX_MILLIS),
        from_micros(millis * MICROS_PER_MILLI),
    )


def to_micros(time: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.call_function("div", time - F.expr(_EPOCH), F.expr(_MICROSECOND))


def to_millis(time: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor_div(to_micros(time), MICROS_PER_MILLI)


def micros_to_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, truncated toward zero to seconds to match document precision."""
    return from_micros(micros - micros % MICROS_PER_SECOND)


def batch_start(time: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``time``."""
    micros = to_micros(time)
    return from_micros(micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND)))


def iso_timestamp(time: Column) -> Column:
    """Format a timestamp as ISO 8601 with second precision and no time zone."""
    # Avoid date_format: it converts through the session time zone and shifts times that fall in a DST gap.
    return F.translate(F.substring_index(time.cast("string"), ".", 1), " ", "T")
