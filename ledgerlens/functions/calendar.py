"""UTC calendar buckets computed arithmetically from epoch seconds.

The day is derived as ``floor(seconds / 86400)`` days after 1970-01-01, so buckets never depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(seconds: Column | str) -> Column:
    """The UTC calendar date holding an epoch second."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(col / 86400).cast("int"))


def month_label(day: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(day, "yyyy-MM")


def week_of_year(day: Column) -> Column:
    """Week of the year as C ``strftime('%W')``: weeks start on Monday, days before the first
    Monday of the year are week 0."""
    return F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7).cast("int")


def month_week_label(day: Column) -> Column:
    """``yyyy-MM Www``, as ``strftime('%Y-%m W%W')``; a week crossing a month end gives two labels."""
    return F.concat(month_label(day), F.lit(" W"), F.lpad(week_of_year(day).cast("string"), 2, "0"))


def year_digits(label: Column | str) -> Column:
    """The four year characters of a month or month-week label."""
    return F.substring(label, 1, 4)


def week_digits(label: Column | str) -> Column:
    """The two week digits of a month-week label."""
    return F.substring(label, 10, 2)


def month_key(day: Column) -> Column:
    """A compact integer month key, ``yyyy * 100 + MM``, cheap to group on."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def month_key_label(key: Column | str) -> Column:
    """``yyyy-MM`` from a :func:`month_key`."""
    col = F.col(key) if isinstance(key, str) else key
    return F.format_string("%04d-%02d", F.floor(col / 100).cast("int"), (col % 100).cast("int"))


def month_week_key(day: Column) -> Column:
    """A compact integer month-week key, ``yyyyMM * 100 + week``."""
    return (month_key(day) * 100 + week_of_year(day)).cast("int")


def month_week_key_label(key: Column | str) -> Column:
    """``yyyy-MM Www`` from a :func:`month_week_key`."""
    col = F.col(key) if isinstance(key, str) else key
    return F.format_string(
        "%04d-%02d W%02d",
        F.floor(col / 10000).cast("int"),
        (F.floor(col / 100) % 100).cast("int"),
        (col % 100).cast("int"),
    )


def month_index(key: Column | str) -> Column:
    """Months since year 0 for a :func:`month_key`, so calendar neighbours differ by one."""
    col = F.col(key) if isinstance(key, str) else key
    return (F.floor(col / 100) * 12 + (col % 100) - 1).cast("int")
