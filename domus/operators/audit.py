"""Audits of constraints that Parquet storage does not enforce, and of stored derived values."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from domus.functions.prices import price_per_square_meter
from domus.schema import CLEAN_COLUMNS


class ConstraintViolation(RuntimeError):
    """Raised instead of writing a table whose audit fails."""


def constraint_audit(df: DataFrame, key: str = "id", columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """One row: total rows, NULL count per column, ids held by several rows, and surplus rows.

    One aggregation by id (partially aggregated before its shuffle, so a hot id costs one row per
    task) carries the per-id row and NULL counts; a global aggregate sums them.
    """
    per_id = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
    )
    non_null = F.col(key).isNotNull()
    out = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        *[F.coalesce(F.sum(f"null_{c}"), F.lit(0)).cast("bigint").alias(f"null_{c}") for c in columns],
        F.count_if(non_null & (F.col("_rows") > 1)).cast("bigint").alias("duplicated_ids"),
        F.count_if(non_null).cast("bigint").alias("_distinct_ids"),
    )
    return out.select(
        "total_rows",
        *[f"null_{c}" for c in columns],
        "duplicated_ids",
        (F.col("total_rows") - F.col("_distinct_ids") - F.col(f"null_{key}")).alias("surplus_rows"),
    )


def audit_passes(audit_row) -> bool:
    """True when every NULL count and the duplicated-id count are zero."""
    d = audit_row.asDict()
    return all(v == 0 for k, v in d.items() if k.startswith("null_")) and d["duplicated_ids"] == 0


def require_audit(df: DataFrame, what: str) -> None:
    """Raise ``ConstraintViolation`` unless ``df`` passes the audit."""
    row = constraint_audit(df).first()
    if not audit_passes(row):
        raise ConstraintViolation(f"{what} fails its constraints: {row.asDict()}")


def stale_ratios(loaded: DataFrame) -> DataFrame:
    """Distinct stored rows whose price per square metre differs from price / area recomputed."""
    expected = price_per_square_meter(F.col("price"), F.col("living_area"))
    candidates = loaded.where(
        F.col("price").isNotNull()
        & (F.col("living_area") > 0)
        & F.col("price_per_square_meter").isNotNull()
    ).select("id", "price", "living_area", F.col("price_per_square_meter").alias("stored"), expected.alias("expected"))
    return candidates.where(~F.col("stored").eqNullSafe(F.col("expected"))).distinct()
