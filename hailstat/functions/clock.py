"""Time arithmetic on epoch seconds. Always uses UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    pmod,
    rint,
    timestamp_micros,
    unix_micros,
    when,
)

from hailstat.functions.numbers import ColumnOrName, column, is_finite

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS = 1_000_000

# The fleet's business day 0 began on 2025-03-03 at 00:00 UTC.
CLOCK_ORIGIN = 1_740_960_000
# Maximum delay between event time and arrival time for an event to count as live.
STALENESS_BUDGET_SECONDS = 60


def seconds_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; null if the value can't be represented."""
    return timestamp_micros(rint(column(seconds) * float(MICROS)).try_cast("bigint"))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return unix_micros(timestamp) / MICROS


def floor_to_interval(seconds: ColumnOrName, interval_seconds: int) -> Column:
    """Round epoch seconds down to the start of their epoch-aligned interval."""
    return floor(column(seconds) / interval_seconds) * float(interval_seconds)


def hour_start(seconds: ColumnOrName) -> Column:
    """Truncate epoch seconds to the hour and return a timestamp."""
    return seconds_to_timestamp(floor_to_interval(seconds, HOUR))


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Return the hour of the day, 0 to 23."""
    return pmod(floor(column(seconds) / HOUR), lit(24)).cast("int")


def business_day(seconds: ColumnOrName, origin: float, day_seconds: float) -> Column:
    """Count whole days of `day_seconds` since `origin`; null if non-finite or outside int32."""
    days = floor((column(seconds) - origin) / day_seconds)
    return when(is_finite(seconds), days.try_cast("int"))


def whole_millis(seconds: ColumnOrName) -> Column:
    """Convert seconds to milliseconds, rounding half away from zero and saturating on overflow."""
    millis = column(seconds) * 1000
    return when(millis < 0, ceil(millis - 0.5)).otherwise(floor(millis + 0.5))


def arrival_delay() -> Column:
    """Return seconds from `timestamp` to `arrived_at`; negative if the device clock is ahead."""
    return (unix_micros("arrived_at") - rint(col("timestamp") * MICROS)) / MICROS
