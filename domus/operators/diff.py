"""Comparison of a stored table with a fresh one by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def table_diff(stored: DataFrame, fresh: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """For each key of either table: ``added``, ``removed``, ``changed`` or ``unchanged``.

    ``fresh`` has one row per key; ``stored`` may repeat a key, which counts as changed when any of its
    rows differs. All stored rows of a key equal the fresh value exactly when their least and greatest
    values do and none is NULL, so one partially aggregated pass over both tables replaces a join, and
    a key with very many stored rows sends one row per task.
    """
    both = stored.select(key, *columns, F.lit(True).alias("_stored")).unionByName(
        fresh.select(key, *columns, F.lit(False).alias("_stored"))
    )
    old = F.col("_stored")
    measures = []
    for i, c in enumerate(columns):
        measures += [
            F.min(F.when(old, F.col(c))).alias(f"_least{i}"),
            F.max(F.when(old, F.col(c))).alias(f"_greatest{i}"),
            F.count_if(old & F.col(c).isNull()).alias(f"_nulls{i}"),
            F.max(F.when(~old, F.col(c))).alias(f"_fresh{i}"),
        ]
    per_key = both.groupBy(key).agg(F.count_if(old).alias("stored_rows"), F.count_if(~old).alias("_fresh_rows"), *measures)
    in_both = (F.col("stored_rows") > 0) & (F.col("_fresh_rows") > 0)
    differing = []
    for i, c in enumerate(columns):
        now = F.col(f"_fresh{i}")
        same = (F.col(f"_nulls{i}") == 0) & (F.col(f"_least{i}") == now) & (F.col(f"_greatest{i}") == now)
        differing.append(F.when(in_both & ~F.coalesce(same, F.lit(False)), F.lit(c)))
    changed = F.concat_ws(",", *differing)
    status = (
        F.when(F.col("stored_rows") == 0, "added").when(F.col("_fresh_rows") == 0, "removed").when(changed != "", "changed").otherwise("unchanged")
    )
    return per_key.select(key, status.alias("status"), "stored_rows", changed.alias("changed_columns"))
