"""Named market queries over a folder of Parquet tables: lives, prices and places of listings.

Each function takes a SparkSession and the folder holding ``feed_lines`` and ``listing_rows``. A row's day
is the real calendar date that its scrape date names; rows without one take no part where days matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from domus.functions.dates import scrape_day
from domus.operators.asof import newest_known
from domus.operators.layout import computed_once
from domus.operators.linkage import same_dwellings
from domus.operators.market import listing_lives, monthly_stock, staying_curve
from domus.operators.parse import accepted, tag_feed, tag_partner_rows
from domus.plans.feed import SOURCE_ORDER, clean_rows, tagged_lines
from domus.sources.feed import read_feed_lines
from domus.sources.tables import read_listing_rows


def _dated(spark: SparkSession, tables_dir: str, *positions: str) -> DataFrame:
    """Accepted feed rows with their day, the source order and the given extra positions."""
    lines = read_feed_lines(spark, tables_dir).select(*SOURCE_ORDER, *positions, "line")
    return clean_rows(tagged_lines(lines, keep_line=False)).withColumn("day", scrape_day(F.col("scraping_date")))


def price_as_of_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted partner offer beside the newest crawled price known when it was delivered.

    Known are the feed rows of the same id in files that had landed by then. The newest is that of the
    latest day; of several on that day, the last in landing order.
    """
    offers = accepted(tag_partner_rows(read_listing_rows(spark, tables_dir))).dropDuplicates(["delivery_seq"])
    offers = offers.select("delivery_seq", "id", F.col("price").alias("partner_price"), "delivered_at")
    feed = _dated(spark, tables_dir, "line_id", "file_modified_at").where(F.col("day").isNotNull())
    feed = feed.select("id", "file_modified_at", "file_name", "line_no", F.col("line_id").alias("feed_line_id"), F.col("day").alias("feed_day"), F.col("price").alias("feed_price"))
    newest = ["feed_day", "file_modified_at", "file_name", "line_no"]
    known = newest_known(offers, feed, "id", asked_at="delivered_at", known_at="file_modified_at", newest_by=newest, columns=["feed_line_id", "feed_day", "feed_price"])
    return known.select("delivery_seq", "id", "partner_price", "feed_line_id", "feed_day", "feed_price")


def relisted_dwellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwellings that are offered under several listing ids, one row per id, so that they count once."""
    tagged = accepted(computed_once(tag_feed(read_feed_lines(spark, tables_dir).select("line")), "feed_lines_tagged"))
    rows = tagged.select("id", scrape_day(F.col("scraping_date")).alias("day"), "municipality", "property_type", "living_area", "price", F.get_json_object("line", "$.description").alias("description"))
    return same_dwellings(rows)


def time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long listings stay on the market by property type, counting those still on offer correctly."""
    return staying_curve(listing_lives(_dated(spark, tables_dir), SOURCE_ORDER))


def monthly_market_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings on offer by property type and month, how many came and went, and the median asking price."""
    return monthly_stock(_dated(spark, tables_dir), SOURCE_ORDER)
