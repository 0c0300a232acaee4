"""Calendar parts and the week numbering rules of the weekly reports.

Three rules are offered:

* ``outlier`` (default): ISO-8601 week number, except that January 1 to 7
  falling on Thursday to Sunday are week 0. The year is the calendar year,
  so late-December days can carry week 1 of the ISO year that follows.
* ``iso``: the plain ISO week number.
* ``monday``: weeks start on Monday inside each calendar year; days before
  the first Monday are week 0. No week is split or borrowed across years.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_RULES = ("outlier", "iso", "monday")


def iso_weekday(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(ts) + 1).cast("bigint")


def iso_week(ts: Column) -> Column:
    return F.weekofyear(ts).cast("bigint")


def outlier_week(ts: Column) -> Column:
    """Week 0 for January 1-7 falling Thursday to Sunday, else the ISO week."""
    early_january = (F.month(ts) == 1) & (F.dayofmonth(ts) <= 7) & (iso_weekday(ts) >= 4)
    return F.when(early_january, F.lit(0).cast("bigint")).otherwise(iso_week(ts))


def monday_week(ts: Column) -> Column:
    """floor((day of year + 7 - ISO weekday) / 7)."""
    return F.floor((F.dayofyear(ts) + 7 - iso_weekday(ts)) / 7).cast("bigint")


def week_number(ts: Column, rule: str = "outlier") -> Column:
    if rule == "outlier":
        return outlier_week(ts)
    if rule == "iso":
        return iso_week(ts)
    if rule == "monday":
        return monday_week(ts)
    raise ValueError(f"unknown week rule {rule!r}; expected one of {WEEK_RULES}")


def calendar_year(ts: Column) -> Column:
    return F.year(ts).cast("bigint")


def iso_year(ts: Column) -> Column:
    """The ISO-8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("bigint")


def monday_start(ts: Column) -> Column:
    """Monday 00:00 of the week holding ``ts``, as timestamp_ntz."""
    return F.date_trunc("week", ts).cast("timestamp_ntz")
