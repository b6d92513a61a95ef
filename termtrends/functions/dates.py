"""Date and time expressions. None depends on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss followed by Z, +hhmm, -hhmm, +hh:mm or -hh:mm and nothing else.
OFFSET_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})\z"

DEFAULT_HORIZON_MONTHS = 6


def _part(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).try_cast("int")


def wall_clock(pub_date: Column) -> Column:
    """The written date and time of an offset timestamp as TIMESTAMP_NTZ; null when invalid.

    The offset is validated but never applied: the result is the wall-clock time.
    """
    second = _part(pub_date, 18, 2)
    parsed = F.try_make_timestamp_ntz(
        _part(pub_date, 1, 4),
        _part(pub_date, 6, 2),
        _part(pub_date, 9, 2),
        _part(pub_date, 12, 2),
        _part(pub_date, 15, 2),
        second,
    )
    return F.when(pub_date.rlike(OFFSET_TIMESTAMP) & (second < 60), parsed)


def iso_offset(pub_date: Column) -> Column:
    """The same text with the offset written +hh:mm (Z becomes +00:00). Call on valid input."""
    offset = F.substring(pub_date, 20, 6)
    normalized = (
        F.when(offset == "Z", F.lit("+00:00"))
        .when(F.length(offset) == 5, F.concat(F.substring(offset, 1, 3), F.lit(":"), F.substring(offset, 4, 2)))
        .otherwise(offset)
    )
    return F.concat(F.substring(pub_date, 1, 19), normalized)


def wall_clock_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, built from text so no session time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, as a long."""
    return F.timestamp_diff("MICROSECOND", wall_clock_literal(dt.datetime(1970, 1, 1)), ts)


def from_micros(count: Column) -> Column:
    """The TIMESTAMP_NTZ that ``micros`` turned into ``count``."""
    return F.timestamp_add("MICROSECOND", count, wall_clock_literal(dt.datetime(1970, 1, 1)))


def months_before(day: Column, months: Column) -> Column:
    """``day`` minus whole calendar months, clamped to the end of a shorter month."""
    return F.add_months(day, -months)


def elapsed_days(day: Column, start: Column) -> Column:
    return F.datediff(day, start).cast("int")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def shift_months(day: dt.date, months: int) -> dt.date:
    """Python twin of ``add_months`` for parameters resolved on the driver."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))
