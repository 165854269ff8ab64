"""Date parsing, weekday labels and UTC timestamps, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    date_add,
    expr,
    get,
    lit,
    make_date,
    make_dt_interval,
    regexp_substr,
    split,
    timestamp_micros,
    trunc,
    try_make_timestamp_ntz,
    unix_micros,
    weekday,
    when,
)

# Weekday labels for the trip reports, Monday first. Downstream consumers expect Thursday as THR.
DAY_LABELS = ("MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN")

_LEADING_DATE_PATTERN = (
    r"\A[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})(?![0-9])"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROS_PER_SECOND = 1_000_000


def day_label(date: Column | str) -> Column:
    """Return the weekday label for a date, or null if the date is null."""
    return get(array(*map(lit, DAY_LABELS)), weekday(date))


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts; return null if it is invalid or outside years 1 to 9999."""
    zero = lit(0)
    timestamp = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(year.between(1, 9999), timestamp.cast("date"))


def rolled_date(text: Column) -> Column:
    """Leniently parse a leading month/day/year date; return null if there is none.

    A month or day out of range rolls over, so 2/30/2015 is March 2. Text after the year is ignored.
    """
    parts = split(regexp_substr(text, lit(_LEADING_DATE_PATTERN)), "/")
    month, day, year = (get(parts, position).cast("int") for position in range(3))
    year_start = make_date(year, lit(1), lit(1))
    return date_add(add_months(year_start, month - 1), day - 1)


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def start_of_day(day: datetime.date) -> Column:
    """Return the start of the given day as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two ``timestamp_ntz`` values in fractional seconds."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + make_dt_interval(secs=seconds)


def to_instant(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type streaming watermarks require."""
    micros = seconds_between(expr(_EPOCH), timestamp_ntz) * _MICROS_PER_SECOND
    return timestamp_micros(micros.cast("bigint"))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
