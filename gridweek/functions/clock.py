"""Arithmetic on timezone-naive UTC timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``timestamp_seconds`` use the session time zone and shift
hours around DST transitions. The functions here are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    floor,
    greatest,
    hour,
    lit,
    pmod,
    timestamp_add,
    to_date,
    weekday,
)

from gridweek.functions.columns import ColumnOrName, as_column

# Weekdays are numbered from Monday = 0.
SATURDAY = 5
HOURS_PER_WEEK = 7 * 24

_EPOCH = date(1970, 1, 1)


def start_of_day(day: ColumnOrName | date) -> Column:
    """Return midnight at the start of ``day``."""
    return (lit(day) if isinstance(day, date) else as_column(day)).cast("timestamp_ntz")


def add_hours(time: ColumnOrName, hours: ColumnOrName | int) -> Column:
    return timestamp_add("HOUR", lit(hours) if isinstance(hours, int) else hours, time)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("int")


def start_of_hour(time: ColumnOrName) -> Column:
    return add_hours(start_of_day(to_date(time)), hour(time))


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    return timestamp_add("SECOND", seconds, start_of_day(_EPOCH))


def to_epoch_hour(time: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return hours_between(start_of_day(_EPOCH), time)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    return add_hours(start_of_day(_EPOCH), epoch_hour)


def cumulative_weekend_hours(epoch_hour: ColumnOrName) -> Column:
    """Count weekend hours up to ``epoch_hour``. Subtract two counts to get the weekend hours in a range."""
    hours_since_monday = as_column(epoch_hour) + 24 * _EPOCH.weekday()
    weekday_hours = 24 * SATURDAY
    current_weekend_hours = greatest(
        pmod(hours_since_monday, lit(HOURS_PER_WEEK)) - weekday_hours, lit(0)
    )
    return (
        floor(hours_since_monday / HOURS_PER_WEEK) * (HOURS_PER_WEEK - weekday_hours)
        + current_weekend_hours
    )


def is_weekend(time: ColumnOrName) -> Column:
    """Check whether ``time`` falls between Saturday 00:00 and Sunday 23:59, inclusive."""
    return weekday(time) >= SATURDAY


def is_in_day_window(
    time: ColumnOrName, day: ColumnOrName | date, days_before: int, days_after: int
) -> Column:
    """Check whether ``time`` is in ``[day - days_before, day + days_after)``, with both bounds at midnight."""
    time = as_column(time)
    day = lit(day) if isinstance(day, date) else as_column(day)
    # Shifting a date is integer addition, whereas ``add_hours`` would do calendar arithmetic on every row.
    return (time >= start_of_day(date_sub(day, days_before))) & (
        time < start_of_day(date_add(day, days_after))
    )


def is_in_period(time: ColumnOrName, start: date | None, end: date | None) -> Column:
    """Check whether a timestamp or date is in ``[start, end)``. A bound of None leaves that side unbounded."""
    time, unbounded = as_column(time), lit(True)
    return (unbounded if start is None else time >= lit(start)) & (
        unbounded if end is None else time < lit(end)
    )
