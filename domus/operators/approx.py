"""One-pass estimates over large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_distinct(df: DataFrame, column: str, name: str) -> DataFrame:
    """Estimated number of distinct non-null values, from mergeable per-task sketches."""
    return df.agg(F.approx_count_distinct(column, rsd=DISTINCT_RSD).cast("bigint").alias(name))


def approx_top_counts(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with their counts, in one pass over ``df``.

    Each task counts the values it reads in a hash table holding one entry per distinct value,
    so only those partial counts cross the shuffle; a distributed top-k then keeps ``k`` rows per
    task. For a column with a bounded domain such as municipality names this is exact, uses less
    memory than a sketch wide enough for a 2% error bound, and reads the data once.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("approx_count"))
    order = [F.desc("approx_count"), F.asc(column)]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), column, "approx_count")
