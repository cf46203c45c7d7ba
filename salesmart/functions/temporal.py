"""Date and time expressions: ISO text parsing, date keys, calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-free ISO-8601: a date, or a date and time joined by 'T' or one space,
# with optional fractional seconds.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"


def parse_iso_timestamp(c: Column) -> Column:
    """ISO-8601 text to ``timestamp_ntz``; anything else, impossible dates included, is NULL."""
    return F.when(c.rlike(ISO_DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def is_iso_timestamp(c: Column) -> Column:
    """True when the text parses with :func:`parse_iso_timestamp`."""
    return parse_iso_timestamp(c).isNotNull()


def date_of(c: Column) -> Column:
    """The calendar date of a timestamp."""
    return c.cast("date")


def date_key(d: Column) -> Column:
    """``yyyymmdd`` integer key of a date (NULL stays NULL)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_formatted(d: Column) -> Column:
    """The same key by formatting; equal to :func:`date_key`."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def day_of_week(d: Column) -> Column:
    """Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(d) - 1).cast("int")


def month_start(d: Column) -> Column:
    """Midnight of the first day of the month of ``d``."""
    return F.trunc(d, "month").cast("timestamp_ntz")


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def start_of_day(d: Column) -> Column:
    """Midnight at the start of a date, as ``timestamp_ntz``."""
    return d.cast("timestamp_ntz")
