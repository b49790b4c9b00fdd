"""Price history of listings from their repeated scrapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from domus.functions.dates import scrape_day


def price_periods(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per id and period in which its asking price stayed the same.

    A day's price is that of its last row in ``order``; rows without a real calendar date are left out.
    The rows are first reduced to one per id and day, so the windows over an id hold at most one row
    per calendar day, however often a placeholder id repeats.
    """
    dated = rows.select("id", scrape_day(F.col("scraping_date")).alias("day"), *order, "price").where(F.col("day").isNotNull())
    daily = dated.groupBy("id", "day").agg(F.max(F.struct(*order, "price")).getField("price").alias("price"))
    by_day = Window.partitionBy("id").orderBy("day")
    seen = daily.select(
        "id",
        "day",
        "price",
        F.lag("price").over(by_day).alias("previous_price"),
        F.lag("day").over(by_day).alias("_day_before"),
        F.max("day").over(Window.partitionBy("id")).alias("_last_day"),
    )
    starts = seen.where(F.col("previous_price").isNull() | (F.col("previous_price") != F.col("price")))
    return starts.select(
        "id",
        F.col("day").alias("valid_from"),
        F.coalesce(F.lead("_day_before").over(by_day), F.col("_last_day")).alias("last_seen"),
        F.lead("day").over(by_day).alias("valid_to"),
        "price",
        "previous_price",
    )
