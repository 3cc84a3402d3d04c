"""Time arithmetic on ``timestamp_ntz`` columns that does not depend on the session time zone.

Durations are kept as exact decimal seconds and converted to floating-point hours only at the
end, so sums do not depend on row order and rounding ties resolve deterministically.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date, trunc, try_divide

SECONDS_PER_HOUR = 3600


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC, as stored in the warehouse. Naive inputs are assumed to be UTC."""
    return (
        moment
        if moment.tzinfo is None
        else moment.astimezone(timezone.utc).replace(tzinfo=None)
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def timestamp_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat(sep=' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def longer_than(start: Column | str, end: Column | str, duration: timedelta) -> Column:
    """Check whether the interval from ``start`` to ``end`` is strictly longer than ``duration``."""
    return _to_column(end) - _to_column(start) > interval_literal(duration)


def within_last(time_col: Column | str, lookback: timedelta, as_of: datetime) -> Column:
    """Check whether ``time_col`` falls in the window ``(as_of - lookback, as_of]``."""
    time_col = _to_column(time_col)
    return (time_col > timestamp_literal(as_of - lookback)) & (
        time_col <= timestamp_literal(as_of)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def seconds_to_hours(seconds: Column | str) -> Column:
    """Convert seconds to hours without rounding."""
    return _to_column(seconds).cast("double") / SECONDS_PER_HOUR


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded hours from ``start`` to ``end``."""
    return seconds_to_hours(seconds_between(start, end))


def round_to_two_decimals(value: Column) -> Column:
    """Round to two decimal places, half away from zero, matching how the dashboards display hours."""
    return F.round(value, 2).cast("decimal(12,2)")


def rounded_hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from ``start`` to ``end`` to two decimal places; 18 seconds rounds to 0.01."""
    return round_to_two_decimals(seconds_between(start, end) / SECONDS_PER_HOUR)


def mean_hours(seconds: Column | str) -> Column:
    """Aggregate non-null durations to their mean in hours, or null if there are none."""
    return seconds_to_hours(try_divide(F.sum(seconds).cast("double"), count(seconds)))


def hour_start(time_col: str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return cycle_start(time_col, timedelta(hours=1))


def cycle_start(time_col: str, duration: timedelta) -> Column:
    """Truncate ``time_col`` to the start of its cycle, a whole-minute tumbling window aligned to midnight."""
    minutes, remainder = divmod(duration, timedelta(minutes=1))
    if remainder or minutes <= 0 or timedelta(days=1) % duration:
        raise ValueError(
            f"a cycle must be whole minutes that divide a day, not {duration}"
        )
    return expr(
        f"CAST(CAST({time_col} AS DATE) AS TIMESTAMP_NTZ)"
        f" + INTERVAL {minutes} MINUTES * ((hour({time_col}) * 60 + minute({time_col})) DIV {minutes})"
    )


def month_start(time_col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(time_col), "month")
