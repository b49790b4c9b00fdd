"""Statistics over listing tables.

Means are arithmetic means of the stored values (the mean price per square metre averages the
already rounded ratios; it is not total price over total area). Every reported double is rounded
half-even to cents. Groups use exact text: case, trailing spaces and Unicode form all count. Ties in
rankings are broken by the group name, ascending by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from domus.functions.dates import leading_day
from domus.functions.labels import date_range_label
from domus.functions.names import name_forms
from domus.functions.rounding import round_half_even
from domus.schema import TYPE_STATS_COLUMNS


def type_stats(listings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per property type (within ``by`` groups): count, mean price, mean area, price per m2 statistics."""
    agg = listings.groupBy(*by, "property_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("price").alias("avg_price"),
        F.avg("living_area").alias("avg_area"),
        F.avg("price_per_square_meter").alias("avg_price_per_sqm"),
        F.min("price_per_square_meter").alias("min_price_per_sqm"),
        F.max("price_per_square_meter").alias("max_price_per_sqm"),
    )
    return agg.select(
        *by,
        "property_type",
        "count",
        *[round_half_even(F.col(c)).alias(c) for c in TYPE_STATS_COLUMNS[2:]],
    )


# Accuracy of the quantile summaries: the rank error is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def ratio_quartiles(listings: DataFrame) -> DataFrame:
    """Per property type: count and the 25th, 50th and 75th percentile of the price per square metre.

    Each task builds a small quantile summary per type and the summaries merge after the
    shuffle, so a type with most of the rows costs one summary per task, not a sort of its rows.
    """
    q = F.percentile_approx("price_per_square_meter", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = listings.groupBy("property_type").agg(F.count(F.lit(1)).alias("count"), q.alias("_q"))
    return agg.select(
        "property_type",
        "count",
        F.col("_q")[0].alias("p25_price_per_sqm"),
        F.col("_q")[1].alias("median_price_per_sqm"),
        F.col("_q")[2].alias("p75_price_per_sqm"),
    )


def types_by_count(stats: DataFrame) -> DataFrame:
    """Rank rows of ``type_stats`` by count, largest first, ties by type.

    ``stats`` has one row per distinct type, which the publication criteria bound to the allowed
    types, so ranking them in one window is cheap.
    """
    order = Window.orderBy(F.desc("count"), F.asc("property_type"))
    return stats.select("property_type", "count", F.row_number().over(order).alias("rank"))


def municipality_stats(listings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per municipality (within ``by`` groups): count, mean price per m2, and the date range as text."""
    agg = listings.groupBy(*by, "municipality").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("price_per_square_meter").alias("avg_price_per_sqm"),
        F.min("scraping_date").alias("_earliest"),
        F.max("scraping_date").alias("_latest"),
    )
    return agg.select(
        *by,
        "municipality",
        "count",
        round_half_even(F.col("avg_price_per_sqm")).alias("avg_price_per_sqm"),
        date_range_label(F.col("_earliest"), F.col("_latest")).alias("date_range"),
    )


def top_municipalities(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` municipalities with the most rows, ties by name; ``rank`` 1..k.

    The limit plans as a distributed top-k (each task keeps k rows), so only k rows are ranked.
    """
    order = [F.desc("count"), F.asc("municipality")]
    top = stats.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "municipality",
        "count",
        "avg_price_per_sqm",
        "date_range",
    )


def top_per_group(stats: DataFrame, group: str, k_col: str, max_k: int, order: list) -> DataFrame:
    """The first ``k_col`` rows of each ``group`` in ``order``, with 1-based ``rank``.

    The rank filter against the literal ``max_k`` lets Spark limit each group inside every task
    before the shuffle; the per-group ``k_col`` is applied after.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_k)
    return ranked.where(F.col("rank") <= F.col(k_col))


def date_ranges(listings: DataFrame) -> DataFrame:
    """Per non-null municipality with a non-null date: earliest and latest date as text, and the label."""
    present = listings.where(F.col("municipality").isNotNull() & F.col("scraping_date").isNotNull())
    agg = present.groupBy("municipality").agg(
        F.min("scraping_date").alias("earliest"), F.max("scraping_date").alias("latest")
    )
    return agg.withColumn("date_range", date_range_label(F.col("earliest"), F.col("latest")))


def monthly_medians(published: DataFrame) -> DataFrame:
    """Per property type and scrape month: count, exact median price per m2, and that of the month before.

    Rows without a real calendar date fall under the month ``unknown``. The exact median keeps one counter
    per distinct value, and published ratios are cents within the criteria's range, so a group's state
    stays bounded however many rows it has.
    """
    date = F.col("scraping_date")
    month = F.when(leading_day(date).isNotNull(), F.substring(date, 1, 7)).otherwise("unknown")
    medians = published.groupBy("property_type", month.alias("month")).agg(
        F.count(F.lit(1)).alias("count"), round_half_even(F.median("price_per_square_meter")).alias("median_price_per_sqm")
    )
    by_month = Window.partitionBy("property_type").orderBy("month")
    month_before = F.date_format(F.add_months(F.try_to_date(F.concat("month", F.lit("-01")), "yyyy-MM-dd"), -1), "yyyy-MM")
    previous = F.when(F.lag("month").over(by_month) == month_before, F.lag("median_price_per_sqm").over(by_month))
    return medians.withColumn("previous_median", previous)


def municipality_spellings(listings: DataFrame) -> DataFrame:
    """Each municipality text with the name to report its place under, and the listings of both.

    Spellings that differ only in case, white space or Unicode form are one place. Its name is the tidied
    spelling with the most listings; among equals, the last by code point.
    """
    texts = listings.groupBy("municipality").agg(F.count(F.lit(1)).alias("listings"))
    forms = texts.withColumn("_forms", name_forms(F.col("municipality"))).select("municipality", "listings", "_forms.*")
    place = Window.partitionBy("place")
    per_name = forms.withColumn("_of_name", F.sum("listings").over(Window.partitionBy("place", "tidy")))
    return per_name.select(
        "municipality",
        F.max(F.struct("_of_name", "tidy")).over(place).getField("tidy").alias("name"),
        "listings",
        F.sum("listings").over(place).alias("place_listings"),
    )


def statistics_report(published: DataFrame, k: int = 10) -> DataFrame:
    """Total, per-type statistics and top municipalities as one table of sections.

    Every section is a small aggregate; they are unioned so the whole report is one result.
    """
    total = published.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("total").alias("section"),
        F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("key"),
        "count",
    )
    ts = type_stats(published)
    ranked = ts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("property_type"))))
    types = ranked.select(
        F.lit("type").alias("section"),
        "rank",
        F.col("property_type").alias("key"),
        "count",
        *TYPE_STATS_COLUMNS[2:],
    )
    towns = top_municipalities(municipality_stats(published), k).select(
        F.lit("municipality").alias("section"),
        F.col("rank").cast("int").alias("rank"),
        F.col("municipality").alias("key"),
        "count",
        "avg_price_per_sqm",
        "date_range",
    )
    return total.unionByName(types, allowMissingColumns=True).unionByName(towns, allowMissingColumns=True).select(
        "section",
        "rank",
        "key",
        "count",
        *[F.col(c).cast("double").alias(c) for c in TYPE_STATS_COLUMNS[2:]],
        F.col("date_range").cast("string").alias("date_range"),
    )
