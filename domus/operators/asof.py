"""As-of joins: for each request, the newest fact that was known when it was made."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def newest_known(requests: DataFrame, facts: DataFrame, key: str, *, asked_at: str, known_at: str, newest_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``requests`` with ``columns`` of the newest fact of its ``key`` known by then, NULL if there was none.

    A fact is known from ``known_at`` on, that moment included. Of the facts known at ``asked_at``, the one
    with the greatest ``newest_by`` counts, so a late fact about an earlier day never hides a newer one.

    Both sides are merged in time order and a running maximum is taken, so no pairs are formed. Each key is
    cut into calendar days of its own: what was known before a day enters it as one row. A placeholder key
    with a large share of all rows is thus spread over as many groups as it has days.
    """
    fact = F.struct(F.struct(*newest_by), F.struct(*columns).alias("told"))
    found = facts.where(F.col(key).isNotNull()).groupBy(key, F.col(known_at).alias("_at")).agg(F.max(fact).alias("_fact"))
    found = found.withColumn("_day", F.to_date("_at"))
    asked = requests.select(key, F.col(asked_at).alias("_at"), F.struct(*requests.columns).alias("_request")).withColumn("_day", F.to_date("_at"))

    days = found.groupBy(key, "_day").agg(F.max("_fact").alias("_fact"))
    days = days.unionByName(asked.select(key, "_day").distinct(), allowMissingColumns=True).groupBy(key, "_day").agg(F.max("_fact").alias("_fact"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", F.max("_fact").over(earlier).alias("_fact")).where(F.col("_fact").isNotNull())

    merged = asked.unionByName(found, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # Rows of the same moment are peers, so a fact counts for requests made as it lands.
    so_far = Window.partitionBy(key, "_day").orderBy(F.col("_at").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = merged.select("_request", F.max("_fact").over(so_far).alias("_known")).where(F.col("_request").isNotNull())
    return known.select("_request.*", *[F.col(f"_known.told.{c}").alias(c) for c in columns])
