"""Record linkage: listings that offer the same dwelling under different ids.

Place, type and area name a block in which two listings can be the same dwelling. Inside it they need
evidence: an asking price both had, or a passage that both descriptions hold. How much an agreement says
depends on how common it is. In a village, two houses of 142 m2 at 1,234,500 are one house; in a city
many flats of 60 m2 cost 500,000. So each agreement is weighed by the number of listings of the block
that would agree by accident, from how often the same evidence occurs in other blocks. The weights come
from the feed itself, so rules don't loosen as it grows.

Evidence is compared for equality, so listings are grouped by it and never paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from domus.functions.names import name_forms
from domus.operators.components import connected_components

PASSAGE_WORDS = 5
TEXT_MARKS = 4
# Accidental agreements that are accepted, per listing.
MAX_CHANCE = 0.01


def text_marks(description: Column) -> Column:
    """The least hashes of a text's passages, one for each of ``TEXT_MARKS`` orders of all passages.

    Two texts share a mark with the probability of their share of common passages; texts of fewer words
    than a passage have none.
    """
    def bound(value: Column, use) -> Column:
        # A lambda's variable is computed once; an expression inside a lambda, once per element.
        return F.transform(F.array(value), use)[0]

    def passages(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - PASSAGE_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, PASSAGE_WORDS)))

    def mark(found: Column, order: int) -> Column:
        return F.array_min(F.transform(found, lambda p: F.xxhash64(p, F.lit(order))))

    def marks(words: Column) -> Column:
        return F.when(F.size(words) >= PASSAGE_WORDS, bound(passages(words), lambda found: F.array(*(mark(found, order) for order in range(TEXT_MARKS)))))

    return bound(F.split(F.trim(F.lower(description)), r"\s+"), marks)


def same_dwellings(rows: DataFrame, max_chance: float = MAX_CHANCE) -> DataFrame:
    """Listings that share their dwelling with another listing, one row per id.

    ``rows`` has one row per scrape: id, day, municipality, property_type, living_area, price and
    description. ``dwelling_id`` is the smallest id of the dwelling, ``dwelling_ids`` the number of its ids,
    and ``chance`` how many accidental agreements would be expected for the id's best evidence.
    The other columns describe the id by its latest scrape, with the days it was first and last seen. An
    id whose scrapes disagree on the area names no single dwelling (crawlers use placeholders) and is left out.
    """
    marks = [f"_mark{i}" for i in range(TEXT_MARKS)]
    rows = rows.withColumn("_marks", text_marks(F.col("description"))).drop("description")
    # One row per id and price, so that an id's prices are never gathered.
    priced = rows.groupBy("id", "price").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.min("living_area").alias("_least_area"),
        F.max("living_area").alias("living_area"),
        F.max(F.struct("day", "municipality", "property_type", "price")).alias("_latest"),
        *[F.min(F.col("_marks")[i]).alias(m) for i, m in enumerate(marks)],
    ).checkpoint()
    listings = priced.groupBy("id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.min("_least_area").alias("_least_area"),
        F.max("living_area").alias("living_area"),
        F.max("_latest").alias("_latest"),
        *[F.min(m).alias(m) for m in marks],
    ).where(F.col("_least_area") == F.col("living_area"))
    listings = listings.select("id", "_latest.municipality", "_latest.property_type", "living_area", "first_day", "last_day", "_latest.price", *marks)
    place = name_forms(F.col("municipality")).getField("place")
    listings = listings.withColumn("_block", F.xxhash64(place, F.lower(F.trim("property_type")), "living_area")).checkpoint()

    prices = priced.select("id", F.xxhash64(F.lit("price"), "price").alias("_seen")).join(listings.select("id", "_block"), "id")
    texts = listings.select("id", F.explode(F.array(*marks)).alias("_mark"), "_block").where(F.col("_mark").isNotNull())
    evidence = prices.select("id", "_block", "_seen").union(texts.select("id", "_block", F.xxhash64(F.lit("text"), "_mark")))

    in_block = listings.groupBy("_block").agg(F.count("*").alias("_listings"))
    groups = evidence.groupBy("_block", "_seen").agg(F.count("*").alias("_agree"), F.min("id").alias("_first"))
    everywhere = groups.groupBy("_seen").agg(F.sum("_agree").alias("_everywhere"))
    total = listings.agg(F.count("*").alias("_total"))
    weighed = groups.where(F.col("_agree") > 1).join(everywhere, "_seen").join(in_block, "_block").join(F.broadcast(total))
    chance = (F.col("_listings") - 1) * (F.col("_everywhere") - F.col("_agree")) / F.col("_total")
    telling = weighed.select("_block", "_seen", "_first", chance.alias("chance")).where(F.col("chance") <= max_chance)
    links = evidence.join(telling, ["_block", "_seen"]).select(F.col("id").alias("a"), F.col("_first").alias("b"), "chance").checkpoint()

    dwellings = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("dwelling_id"))
    sizes = dwellings.groupBy("dwelling_id").agg(F.count("*").alias("dwelling_ids"))
    best = links.groupBy(F.col("a").alias("id")).agg(F.min("chance").alias("chance"))
    found = dwellings.join(sizes, "dwelling_id").join(best, "id").join(listings.drop("_block", *marks), "id")
    return found.select("dwelling_id", "id", "dwelling_ids", "chance", "municipality", "property_type", "living_area", "first_day", "last_day", "price")
