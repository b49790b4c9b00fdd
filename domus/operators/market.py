"""How long listings stay on the market, and how many are on offer month by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

# A listing seen this many days before the newest scrape of all, or later, is still on offer.
STILL_OFFERED_DAYS = 30


def _still_offered(last_day: str, latest: str) -> Column:
    return F.date_diff(latest, last_day) <= STILL_OFFERED_DAYS


def listing_lives(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per id: the property type of its first row in ``order``, its first and last day, and whether it ended.

    ``rows`` has id, day, property_type and ``order``. Ids without any day are left out.
    """
    lives = rows.groupBy("id").agg(
        F.min(F.struct(*order, "property_type")).getField("property_type").alias("property_type"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    ).where(F.col("first_day").isNotNull())
    latest = lives.agg(F.max("last_day").alias("latest_day"))
    return lives.join(F.broadcast(latest)).withColumn("ended", ~_still_offered("last_day", "latest_day"))


def staying_curve(lives: DataFrame) -> DataFrame:
    """Per property type and number of days after which listings ended: the share that stays longer.

    This is the Kaplan-Meier estimate: a listing that is still on offer counts as at risk up to its age so
    far and never as ended. Lives are first counted by type and length, so the windows over a type hold one
    row per length, at most one for each calendar day.
    """
    days = F.date_diff("last_day", "first_day").alias("days")
    counts = lives.groupBy("property_type", days).agg(F.count("*").alias("_listings"), F.count_if("ended").alias("ended"))
    longer = Window.partitionBy("property_type").orderBy(F.desc("days"))
    up_to = Window.partitionBy("property_type").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = counts.withColumn("at_risk", F.sum("_listings").over(longer))
    curve = curve.withColumn("still_listed", F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to))
    return curve.where(F.col("ended") > 0).select("property_type", "days", "at_risk", "ended", "still_listed")


def monthly_stock(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per property type and month: listings on offer, how many came and went, and their median price.

    ``rows`` has id, day, property_type, price and ``order``. A listing enters in the month of its first
    day and leaves in that of its last, unless it is still on offer. Its price in a month is that of the
    last row of its last day so far. Months without any change are included, up to the newest scrape.

    The rows are reduced to one per id and month before anything is ordered by id. The median comes from
    counts by price, so a month's listings are never gathered.
    """
    month = F.trunc("day", "month").alias("month")
    monthly = rows.groupBy("id", month).agg(
        F.min(F.struct(*order, "property_type")).alias("_first_row"),
        F.min("day").alias("_first_day"),
        F.max(F.struct("day", *order, "price")).alias("_last_row"),
    )
    whole, by_month = Window.partitionBy("id"), Window.partitionBy("id").orderBy("month")
    monthly = monthly.select(
        "id",
        "month",
        F.min("_first_row").over(whole).getField("property_type").alias("property_type"),
        F.min("_first_day").over(whole).alias("first_day"),
        F.max(F.when(F.col("month").isNotNull(), F.col("_last_row.day"))).over(whole).alias("last_day"),
        F.lead("month").over(by_month).alias("_next"),
        F.col("_last_row.price").alias("price"),
    ).where(F.col("month").isNotNull())
    latest = F.broadcast(monthly.agg(F.max("last_day").alias("latest_day")))
    monthly = monthly.join(latest).withColumn("_gone", F.when(~_still_offered("last_day", "latest_day"), F.trunc("last_day", "month")))

    # A price holds from its month until the listing's next row, or until it goes; without either, to the end.
    end = F.coalesce("_next", "_gone", F.add_months(F.trunc("latest_day", "month"), 1))
    held = monthly.where(F.col("month") < end).select("property_type", F.explode(F.sequence("month", F.add_months(end, -1), F.expr("interval 1 month"))).alias("month"), "price")
    counts = held.groupBy("property_type", "month", "price").agg(F.count("*").alias("_n"))
    closing = counts.groupBy("property_type", "month").agg(F.sum("_n").alias("closing"), F.percentile("price", 0.5, F.col("_n")).alias("median_price"))

    is_first = F.col("month") == F.trunc("first_day", "month")
    entered = monthly.where(is_first).groupBy("property_type", "month").agg(F.count("*").alias("entered"))
    left = monthly.where(F.col("month") == F.col("_gone")).groupBy("property_type", "month").agg(F.count("*").alias("left_market"))
    begins = entered.groupBy("property_type").agg(F.min("month").alias("_begin")).join(latest)
    months = F.sequence("_begin", F.trunc("latest_day", "month"), F.expr("interval 1 month"))
    calendar = begins.select("property_type", F.explode(months).alias("month"))
    joined = calendar
    for part in (entered, left, closing):
        joined = joined.join(part, ["property_type", "month"], "left")
    filled = joined.select("property_type", "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("entered", "left_market", "closing")], "median_price")
    opening = F.lag("closing", 1, 0).over(Window.partitionBy("property_type").orderBy("month"))
    return filled.select("property_type", F.date_format("month", "yyyy-MM").alias("month"), opening.alias("opening"), "entered", "left_market", "closing", "median_price")
