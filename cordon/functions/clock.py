"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Taxi meters record local time without a time zone. Spark's ``unix_timestamp``, ``timestampdiff`` and ``date_trunc`` use
the session time zone and are off by an hour around DST transitions. These functions don't depend on that time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    explode,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    sequence,
    trunc,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return _exact_seconds(start, end).cast("double")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end`` as a long, for exact arithmetic."""
    return (_exact_seconds(start, end) * MICROS_PER_SECOND).cast("long")


def start_of_day(day: Column | date) -> Column:
    """Return midnight at the start of ``day``."""
    return lit(day).cast("date").cast("timestamp_ntz")


def minute_interval(minutes: Column | int) -> Column:
    """Return an interval of the given number of minutes, for timestamp arithmetic."""
    return make_dt_interval(mins=lit(minutes))


def microsecond_interval(micros: Column) -> Column:
    """Return an interval of the given number of microseconds, for timestamp arithmetic."""
    return expr("INTERVAL 1 MICROSECOND") * micros


def slot_start(timestamp: Column, slot_minutes: int) -> Column:
    """Round ``timestamp`` down to the start of its time slot. ``slot_minutes`` must divide a day evenly."""
    if slot_minutes <= 0 or 24 * 60 % slot_minutes:
        raise ValueError(f"A day can't be cut into slots of {slot_minutes} minutes.")
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return start_of_day(timestamp) + minute_interval(
        minute_of_day - minute_of_day % slot_minutes
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp.cast("date"), "month")


def weekday(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp.cast("date")) - 1


def is_weekend(timestamp: Column) -> Column:
    return weekday(timestamp).isin(0, 6)


def within_months(
    timestamp: Column, year: int, first_month: int = 1, last_month: int = 12
) -> Column:
    """Check if ``timestamp`` is in an inclusive range of months. A range predicate avoids per-row calendar math."""
    end = date(year + last_month // 12, last_month % 12 + 1, 1)
    return (timestamp >= start_of_day(date(year, first_month, 1))) & (
        timestamp < start_of_day(end)
    )


def explode_date_range(start_date: Column | date, end_date: Column | date) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))
