"""Publication filters and criteria sets.

The filters compare exactly: type names are case-sensitive with no trimming, dates are compared as
text by code point, and a NULL fails every test. An empty type list selects nothing. Criteria are
passed as literals, so quotes in a value are ordinary characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from domus.schema import DEFAULT_CRITERIA, Criteria
from domus.session import checkpoint_root

# Criteria tables are configuration; beyond this many (set, type) rows, each of a few short values, they
# are joined in chunks, each of which is small enough to broadcast.
MAX_BROADCAST_CRITERIA = 10_000


def price_range(lo: float | Column, hi: float | Column) -> Column:
    """Price per square metre between ``lo`` and ``hi``, both included."""
    ratio = F.col("price_per_square_meter")
    return (ratio >= lo) & (ratio <= hi)


def type_in(types: tuple[str, ...] | list[str]) -> Column:
    """Property type equal to one of ``types``; false for an empty list."""
    return F.col("property_type").isin(*types) if types else F.lit(False)


def date_after(min_date: str | Column) -> Column:
    """Scrape date after ``min_date``, compared as text by code point."""
    return F.col("scraping_date") > min_date


def criteria_condition(c: Criteria = DEFAULT_CRITERIA) -> Column:
    """All three publication tests of ``c`` as one condition (NULL when a tested value is NULL)."""
    return price_range(c.min_price_per_sqm, c.max_price_per_sqm) & type_in(c.property_types) & date_after(c.min_date)


def apply_criteria(df: DataFrame, c: Criteria = DEFAULT_CRITERIA) -> DataFrame:
    """Rows passing all three criteria; a NULL test drops the row, and the tests reach the scan."""
    return df.where(criteria_condition(c))


def criteria_set_types(filter_sets: DataFrame) -> DataFrame:
    """One row per (set, allowed type), duplicates in a set's list removed."""
    return filter_sets.select(
        "set_id",
        "min_price_per_sqm",
        "max_price_per_sqm",
        "min_date",
        F.explode(F.array_distinct("property_types")).alias("_type"),
    )


def select_by_criteria_sets(listings: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Every (set, listing) pair where the listing passes the set's criteria, with ``set_id`` first.

    The sets are exploded to one row per allowed type and joined on the type, with the range and
    date tests as join conditions, so the listings are never shuffled. The exploded rows are counted
    before they are broadcast; more than ``MAX_BROADCAST_CRITERIA`` are joined in chunks of about that
    size, against listings that are computed once and stored in the shared checkpoint folder.
    """
    sets = criteria_set_types(filter_sets)
    n_chunks = max(1, math.ceil(sets.count() / MAX_BROADCAST_CRITERIA))
    if n_chunks == 1:
        chunks = [sets]
    else:
        checkpoint_root(listings.sparkSession)
        listings = listings.checkpoint()
        chunk_of = F.pmod(F.xxhash64("set_id", "_type"), F.lit(n_chunks))
        chunks = [sets.where(chunk_of == i) for i in range(n_chunks)]
    cond = (
        (F.col("property_type") == F.col("_type"))
        & (F.col("price_per_square_meter") >= F.col("min_price_per_sqm"))
        & (F.col("price_per_square_meter") <= F.col("max_price_per_sqm"))
        & (F.col("scraping_date") > F.col("min_date"))
    )
    out = None
    for chunk in chunks:
        joined = listings.join(F.broadcast(chunk), cond, "inner").select("set_id", *listings.columns)
        out = joined if out is None else out.unionByName(joined)
    return out
