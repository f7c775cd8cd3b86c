"""Calendar expressions. All are session-time-zone independent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of ``d``, as a date."""
    return F.trunc(d, "month")


def year_earlier(d: Column) -> Column:
    """The same day one year earlier; 29 February maps to 28 February."""
    return F.add_months(d, -12)


def iso_year(d: Column) -> Column:
    """ISO-8601 week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), d)


def iso_week(d: Column) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(d)


def iso_week_labels(d: Column) -> tuple[Column, Column]:
    """('202053', '2020/W53') for 2021-01-03: ISO year and two-digit ISO week."""
    week = F.lpad(iso_week(d).cast("string"), 2, "0")
    year = iso_year(d).cast("string")
    return F.concat(year, week), F.concat(year, F.lit("/W"), week)


def month_labels(d: Column) -> tuple[Column, Column]:
    """('202101', '2021/M01')."""
    return F.date_format(d, "yyyyMM"), F.date_format(d, "yyyy/'M'MM")


def quarter_labels(d: Column) -> tuple[Column, Column]:
    """('20211', '2021/Q1')."""
    return F.date_format(d, "yyyyQ"), F.date_format(d, "yyyy/'Q'Q")


def day_names(d: Column) -> tuple[Column, Column]:
    """English day name and its three-letter form: ('Sunday', 'Sun')."""
    return F.date_format(d, "EEEE"), F.date_format(d, "EEE")


def month_name(d: Column) -> Column:
    """English month name: 'January'."""
    return F.date_format(d, "MMMM")
