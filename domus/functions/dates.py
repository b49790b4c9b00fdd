"""Scrape dates: normalisation of their text, and the calendar day it names.

Crawlers write dates as ``YYYYMMDD`` or already dashed. Any value of exactly eight characters is cut
4-2-2 and joined with dashes; all other values pass through untouched. Nothing is parsed or checked,
so ``20211399`` becomes ``2021-13-99``. Dates stay text: the publication filter and the reports
compare them as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def normalize_date(date: Column) -> Column:
    """Dash an eight-character date; return any other value unchanged (NULL stays NULL)."""
    return F.when(
        F.length(date) == 8,
        F.concat_ws("-", F.substring(date, 1, 4), F.substring(date, 5, 2), F.substring(date, 7, 2)),
    ).otherwise(date)


def leading_day(date: Column) -> Column:
    """The real calendar date that ``date`` begins with as YYYY-MM-DD, or NULL."""
    day = F.substring(date, 1, 10)
    return F.when(day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(day, "yyyy-MM-dd"))


def scrape_day(date: Column) -> Column:
    """The real calendar date of a scrape: a leading YYYY-MM-DD, or all of DD/MM/YYYY or DD.MM.YYYY."""
    day_first = F.when(
        date.rlike(r"\A[0-9]{2}([/.])[0-9]{2}\1[0-9]{4}\z"), F.try_to_date(F.translate(date, "/", "."), "dd.MM.yyyy")
    )
    return F.coalesce(leading_day(date), day_first)
