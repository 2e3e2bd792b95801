"""UTC calendar arithmetic on epoch microseconds, independent of the session and host time zones.

String arguments are SQL expressions, usually just a column name.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def _floor_micros(timestamp: str, step: timedelta) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(step)}L))"


def floor_time(timestamp: str, step: timedelta) -> Column:
    """Round the timestamp down to the start of its UTC interval of length `step`."""
    return F.expr(f"timestamp_micros({_floor_micros(timestamp, step)})")


def step_number(timestamp: str, step: timedelta) -> Column:
    """Return the index of the `step` interval containing the timestamp, counted from the epoch."""
    return F.expr(f"{_floor_micros(timestamp, step)} div {to_micros(step)}L")


def step_start(number: str, step: timedelta) -> Column:
    """Return the start timestamp of the interval with the given `step_number`."""
    return F.expr(f"timestamp_micros(({number}) * {to_micros(step)}L)")


def add_steps(timestamp: str, num_steps: str | int, step: timedelta) -> Column:
    """Add `num_steps` intervals of length `step` to the timestamp."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp}) + ({num_steps}) * {to_micros(step)}L)"
    )


def previous_microsecond_sql(timestamp: str) -> str:
    """Return a SQL expression for the timestamp minus one microsecond."""
    return f"timestamp_micros(unix_micros({timestamp}) - 1)"


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def steps_between(start: str, end: str, step: timedelta) -> Column:
    """Return the number of whole steps between `start` and a later `end`."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) div {to_micros(step)}L")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros(timestamp, DAY)} div {to_micros(DAY)}L))"
    )


def utc_midnight(date: str) -> Column:
    """Return the timestamp of midnight UTC at the start of the date."""
    return step_start(f"unix_date({date})", DAY)


def week_start(date: str | Column) -> Column:
    """Truncate a date column to the Monday of its week."""
    return F.trunc(date, "week")


def hour_bitmask(timestamp: str) -> Column:
    """Encode the UTC hour as one bit of a 24-bit mask, so `bit_or` gives the set of hours present in a day."""
    return F.expr(
        f"shiftleft(1, int(pmod(unix_micros({timestamp}), {to_micros(DAY)}L) div {to_micros(HOUR)}L))"
    )
