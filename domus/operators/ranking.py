"""Global numbering and running offsets in a total order, without gathering rows into one task.

A window with no partition key moves every row to a single task. Instead, the rows are range
partitioned and sorted, each row gets its partition and position, and one small aggregate per
partition gives each partition's offset. Only that aggregate, one row per partition, is ordered
globally. The numbered frame is checkpointed first, so a recomputed task can never renumber rows.
These helpers are meant for tables of modest width (files, splits, groups), not raw records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def with_running_offset(df: DataFrame, order: Sequence[str | Column], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    part = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    tagged = tagged.checkpoint()
    # Within a partition the rows are already in order; the window stays inside that partition.
    local = tagged.withColumn("_local", F.coalesce(F.sum(weight).over(part), F.lit(0)))
    sizes = tagged.groupBy("_part").agg(F.sum(weight).alias("_w"))
    # One row per partition: ordering these in one task is bounded by the partition count.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_w").over(earlier), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_part", "_before")), "_part").withColumn(
        name, (F.col("_before") + F.col("_local")).cast("bigint")
    )
    return out.drop("_part", "_pos", "_local", "_before")


def with_global_index(df: DataFrame, order: Sequence[str | Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` in ``order``, which must be total."""
    ones = df.withColumn("_one", F.lit(1))
    out = with_running_offset(ones, order, "_one", name)
    return out.withColumn(name, F.col(name) + F.lit(start)).drop("_one")
