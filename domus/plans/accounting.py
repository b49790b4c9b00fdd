"""Stage accounting: how many feed lines survive each step of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from domus.operators.filters import criteria_condition
from domus.operators.parse import INVALID_FIELD, MALFORMED, NO_PRICE, NON_POSITIVE_AREA
from domus.plans.feed import SOURCE_ORDER, tagged_lines
from domus.schema import DEFAULT_CRITERIA, Criteria

STAGES = ("raw", "valid", "priced", "offered", "loaded", "published")


def stage_counts(lines: DataFrame, criteria: Criteria = DEFAULT_CRITERIA) -> DataFrame:
    """One row: lines read, then left after validation, price and area, positive measures,
    first-per-id de-duplication and the publication criteria.

    A single aggregation by id (rejected lines share a NULL id) counts each group's lines by
    outcome and keeps its first accepted row's verdict; a global sum finishes every stage.
    """
    tagged = tagged_lines(lines, keep_line=False)
    reason = F.col("reject_reason")
    ok = reason.isNull()
    passes = F.coalesce(criteria_condition(criteria), F.lit(False))
    per_id = tagged.groupBy(F.when(ok, F.col("id")).alias("_id")).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(ok | ~reason.isin(MALFORMED, INVALID_FIELD)).alias("valid"),
        F.count_if(ok | ~reason.isin(MALFORMED, INVALID_FIELD, NO_PRICE, NON_POSITIVE_AREA)).alias("priced"),
        F.count_if(ok).alias("offered"),
        F.min(F.when(ok, F.struct(*[F.col(c) for c in SOURCE_ORDER], passes.alias("passes")))).alias("_first"),
    )
    return per_id.agg(
        *[F.sum(s).cast("bigint").alias(s) for s in STAGES[:4]],
        F.count_if(F.col("_first").isNotNull()).cast("bigint").alias("loaded"),
        F.count_if(F.coalesce(F.col("_first.passes"), F.lit(False))).cast("bigint").alias("published"),
    )
