"""Partition layout helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows; otherwise leave the join
    strategy to Spark (a shuffle join, or a broadcast if AQE measures it small)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """Keep later filters above ``df``'s derived columns, so each is computed once per row.

    Catalyst pushes a filter below the projections that define the columns it tests, replacing
    each column by its defining expression; an expensive derivation (JSON parsing, regular
    expressions, exact rounding) then runs inside the filter and again in the projection, once
    per reference. Filters are not pushed through an observation, which also publishes the row
    count as a metric of the run, under ``name`` and a suffix that sets each use apart.
    """
    return df.observe(f"{name}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))
