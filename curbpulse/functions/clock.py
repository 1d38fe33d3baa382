"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` convert through the session time zone, which shifts
timestamps that fall in a DST transition. This module uses intervals, dates and windows instead.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbpulse.functions.values import ColumnLike, as_column

EPOCH = "1970-01-01 00:00:00"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
MICROS_PER_DAY = HOURS_PER_DAY * MICROS_PER_HOUR

# Weekdays are numbered from Monday (0) to Sunday (6), and weeks are ISO weeks.
CALENDAR_FIELDS = {
    "hour": F.hour,
    "day": F.dayofmonth,
    "month": F.month,
    "dayofweek": F.weekday,
    "weekday": F.weekday,
    "dayofyear": F.dayofyear,
    "week_of_year": F.weekofyear,
}


def calendar_fields(time: ColumnLike, *names: str) -> dict[str, Column]:
    """Return the requested calendar fields of ``time`` as a mapping for ``withColumns``."""
    return {name: CALENDAR_FIELDS[name](time) for name in names}


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string."""
    return F.lit(text).cast("timestamp_ntz")


def _whole_units_between(start: ColumnLike, end: ColumnLike, unit: str) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(f"INTERVAL 1 {unit}")
    )


def epoch_micros(time: ColumnLike) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return _whole_units_between(timestamp_ntz_literal(EPOCH), time, "MICROSECOND")


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert nanoseconds since the Unix epoch to a timestamp, rounded down to microseconds."""
    micros = F.call_function("div", nanos - F.pmod(nanos, F.lit(1000)), F.lit(1000))
    return timestamp_ntz_literal(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def minutes_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in fractional minutes, negative if ``end`` is earlier."""
    return _whole_units_between(start, end, "MICROSECOND") / MICROS_PER_MINUTE


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in whole hours, truncated toward zero."""
    return _whole_units_between(start, end, "HOUR")


def add_hours(time: ColumnLike, hours: Column | int) -> Column:
    """Add the given number of hours to ``time``."""
    return as_column(time) + F.expr("INTERVAL 1 HOUR") * hours


def hour_start(time: ColumnLike) -> Column:
    """Truncate ``time`` to the start of the hour.

    A tumbling window is the cheapest option because it uses only integer arithmetic. It drops rows with a null
    timestamp, so nulls are coalesced to a placeholder. Spark allows it on only one column per projection.
    """
    window = F.window(F.coalesce(time, timestamp_ntz_literal(EPOCH)), "1 hour")
    return F.when(F.isnotnull(time), window["start"])


def to_calendar_date(time: ColumnLike) -> Column:
    """Cast ``time`` to a date."""
    return as_column(time).cast("date")


def week_end(time: ColumnLike) -> Column:
    """Return the last day of the Monday-to-Sunday week containing ``time``."""
    return F.date_add(to_calendar_date(time), 6 - F.weekday(time))


def month_start(time: ColumnLike) -> Column:
    """Return the first day of the month containing ``time``."""
    return F.trunc(to_calendar_date(time), "month")


def month_end(time: ColumnLike) -> Column:
    """Return the last day of the month containing ``time``."""
    return F.last_day(to_calendar_date(time))


def quarter_end(time: ColumnLike) -> Column:
    """Return the last day of the calendar quarter containing ``time``."""
    return F.last_day(F.add_months(F.trunc(to_calendar_date(time), "quarter"), 2))


def _calendar_months_between(first: ColumnLike, last: ColumnLike) -> Column:
    return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)


@dataclass(frozen=True)
class Period:
    """A time granularity, with functions to bucket a timestamp, count periods between labels and advance a label."""

    label: Callable[[ColumnLike], Column]
    steps_between: Callable[[ColumnLike, ColumnLike], Column]
    advance: Callable[[ColumnLike, Column], Column]


HOUR = Period(hour_start, hours_between, add_hours)
WEEK = Period(
    week_end,
    lambda first, last: F.floor(F.datediff(last, first) / 7),
    lambda label, steps: F.date_add(label, (steps * 7).cast("int")),
)
MONTH = Period(
    month_end,
    _calendar_months_between,
    lambda label, steps: F.last_day(F.add_months(label, steps)),
)
QUARTER = Period(
    quarter_end,
    lambda first, last: F.floor(_calendar_months_between(first, last) / 3),
    lambda label, steps: F.last_day(F.add_months(label, steps * 3)),
)
PERIODS = {"hour": HOUR, "week": WEEK, "month": MONTH, "quarter": QUARTER}
