"""Date and timestamp expressions in the warehouse's formats."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, dayofmonth, lit, month, weekday, year


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(date_col: Column | str) -> Column:
    """Return the date dimension key as a yyyymmdd integer."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def year_and_month(date_col: Column | str) -> dict[str, Column]:
    """Return ``year`` and ``month`` expressions for use with ``withColumns``."""
    return {"year": year(date_col), "month": month(date_col)}


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def weekday_name(date_col: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return date_format(date_col, "EEEE")


def month_name(date_col: Column | str) -> Column:
    """Return the full English name of the month."""
    return date_format(date_col, "MMMM")
