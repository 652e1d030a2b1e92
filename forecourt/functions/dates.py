"""Date and time expressions. Timestamps are local wall-clock times in any session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    date_sub,
    expr,
    hour,
    lit,
    make_dt_interval,
    trunc,
    unix_micros,
    weekday,
)

from forecourt.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def sale_day(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(sale_day(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return sale_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(sale_day(timestamp)) >= 5


def clock_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since the epoch, for ordering and subtracting timestamps."""
    elapsed = as_column(timestamp) - _epoch()
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def wall_clock(instant: ColumnOrName, time_zone: str) -> Column:
    """Convert an instant to local wall-clock time in ``time_zone``."""
    utc_timestamp = _epoch() + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def lookback_start(
    as_of: date, days: int = 0, months: int = 0, years: int = 0
) -> Column:
    """Subtract an interval from ``as_of``, clamping to month end: 31 May - 3 months is 28 Feb."""
    return date_sub(add_months(lit(as_of), -(12 * years + months)), days)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO string as a timestamp, returning null for malformed input."""
    return as_column(text).try_cast("timestamp_ntz")


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
