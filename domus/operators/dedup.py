"""First row per key and insert-only anti-joins.

The first row of each listing id is found with one aggregation: the minimum of a struct whose
leading fields are the order columns. Spark aggregates partially before the shuffle, so every task
sends at most one row per id, however many times a hot id (such as a placeholder) repeats. A window
``row_number`` would instead sort all rows of a hot id in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def first_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row that comes first in ``order`` (a total order within each key).

    Returns the key columns, then ``columns`` (default: all others, order columns included).
    """
    keys = [key] if isinstance(key, str) else list(key)
    keep = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    packed = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    packed += [F.col(c) for c in keep]
    first = df.groupBy(*keys).agg(F.min(F.struct(*packed)).alias("_first"))
    out = [F.col(k) for k in keys]
    for c in keep:
        out.append(F.col(f"_first.{c}").alias(c))
    return first.select(*out)


def rows_with_new_keys(incoming: DataFrame, existing: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``incoming`` whose key equals no non-null key of ``existing`` (insert-only)."""
    known = existing.select(key).where(F.col(key).isNotNull()).distinct()
    return incoming.join(known, key, "left_anti")
