"""Calendar expressions: weekdays, months, trailing windows and rush periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Sunday first, indexed by the 0-based weekday number.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Default "today" of the reports and the default clock of summary writes.
DEFAULT_AS_OF = dt.date(2024, 11, 15)
DEFAULT_NOW = dt.datetime(2024, 11, 15, 12, 0, 0)
DEFAULT_UPSERT_CUTOFF = dt.datetime(2024, 10, 1, 0, 0, 0)

# Rush periods by start hour (inclusive ranges).
MORNING_RUSH_HOURS = (7, 9)
EVENING_RUSH_HOURS = (17, 19)


def as_date(value: dt.date | str | None) -> dt.date:
    """Parse a date parameter; ``None`` gives the default as-of date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: dt.datetime | str | None, default: dt.datetime = DEFAULT_NOW) -> dt.datetime:
    """Parse a timestamp parameter; ``None`` gives ``default``."""
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal (no time zone)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def months_before(as_of: dt.date, months: int) -> dt.date:
    """``as_of`` minus ``months`` calendar months; a day past the target
    month's end becomes its last day (2024-08-31 minus 6 months is
    2024-02-29)."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month0 = divmod(total, 12)
    month = month0 + 1
    if month == 12:
        last_day = 31
    else:
        last_day = (dt.date(year, month + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last_day))


def weekday(date_col: Column) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(date_col) - 1).cast("int")


def day_name(weekday_col: Column) -> Column:
    """English weekday name for a 0-based weekday number."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, weekday_col + 1)


def month_start(date_col: Column) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(date_col, "month")


def day_type(weekday_col: Column) -> Column:
    """'Weekend' for Sunday and Saturday, otherwise 'Weekday'."""
    return F.when(weekday_col.isin(0, 6), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def time_period(hour_col: Column) -> Column:
    """Rush-hour label of a start hour; weekends use the same hours."""
    return (
        F.when(hour_col.between(*MORNING_RUSH_HOURS), F.lit("Morning Rush"))
        .when(hour_col.between(*EVENING_RUSH_HOURS), F.lit("Evening Rush"))
        .otherwise(F.lit("Off Peak"))
    )
