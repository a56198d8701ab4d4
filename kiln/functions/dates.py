"""Calendar and reporting-period expressions (all on DATE columns, zone free).

Weeks run Monday to Sunday and belong to the month (and year) of their
Monday; the n-th week of a month is the one whose Monday falls on day
7(n-1)+1 .. 7n of that month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_monday(day: Column, offset: int = 0) -> Column:
    """The Monday on or before ``day``, moved by ``offset`` weeks (-1: week before)."""
    return F.date_add(F.trunc(day, "week"), 7 * offset)


def week_sunday(day: Column, offset: int = 0) -> Column:
    return F.date_add(week_monday(day, offset), 6)


def week_label(day: Column, offset: int = 0) -> Column:
    """'yyyy-MM-n': month of the week's Monday and the week's number in that month."""
    monday = week_monday(day, offset)
    n = F.floor((F.dayofmonth(monday) - 1) / 7) + 1
    return F.concat(F.date_format(monday, "yyyy-MM"), F.lit("-"), n.cast("string"))


def month_label(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def month_first(day: Column, offset: int = 0) -> Column:
    return F.add_months(F.trunc(day, "month"), offset)


def month_last(day: Column, offset: int = 0) -> Column:
    return F.last_day(month_first(day, offset))


def year_first(day: Column) -> Column:
    return F.trunc(day, "year")


def year_last(day: Column) -> Column:
    return F.make_date(F.year(day), F.lit(12), F.lit(31))


def is_monday(day: Column) -> Column:
    return F.dayofweek(day) == 2


def is_sunday(day: Column) -> Column:
    return F.dayofweek(day) == 1


def is_first_of_month(day: Column) -> Column:
    return F.dayofmonth(day) == 1


def is_last_of_month(day: Column) -> Column:
    return day == F.last_day(day)


def is_last_of_year(day: Column) -> Column:
    return (F.month(day) == 12) & (F.dayofmonth(day) == 31)


def epoch_seconds_of_day(day: Column) -> Column:
    """Epoch seconds of the date's UTC midnight."""
    return (F.unix_date(day).cast("bigint") * 86400)


def sunday_on_or_before(day: Column) -> Column:
    return F.date_sub(day, F.dayofweek(day) - 1)


def previous_month_end(day: Column) -> Column:
    return F.date_sub(day, F.dayofmonth(day))


def days_between(start: Column, end: Column) -> Column:
    """Every day from ``start`` to ``end``, both included; none when end < start."""
    return F.when(end >= start, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))


def elapsed(end: Column, start: Column, unit_ms: int) -> Column:
    """(end - start) in whole units, each instant first cut to the millisecond.

    Truncated toward zero; null input gives 0.
    """
    diff = F.unix_millis(end) - F.unix_millis(start)
    return F.coalesce((diff / F.lit(unit_ms)).cast("bigint"), F.lit(0).cast("bigint"))


def shift_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", F.coalesce(seconds, F.lit(0)), ts)
