"""Calendar fields of wall-clock order times (``timestamp_ntz``, no zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_day(ts: Column | str) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(ts)


def iso_dow(ts: Column | str) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return (F.weekday(ts) + F.lit(1)).cast("int")


def weekday_name(ts: Column | str) -> Column:
    """English three-letter weekday name, Mon to Sun."""
    return F.date_format(ts, "E")


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53 (week 1 holds the year's first Thursday)."""
    return F.weekofyear(ts).cast("int")


def month(ts: Column | str) -> Column:
    return F.month(ts).cast("int")


def year(ts: Column | str) -> Column:
    return F.year(ts).cast("int")


def hour(ts: Column | str) -> Column:
    return F.hour(ts).cast("int")


def day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(ts).cast("int")
