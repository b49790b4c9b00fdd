"""Exact half-even rounding of doubles to two decimals.

Listings store the price per square metre rounded to cents, and reports round their means. The
rounding must act on the exact binary value of the double, with a true tie going to the even digit
(so 2.675, stored as 2.67499999..., gives 2.67). Spark's ``round`` and ``bround`` work on the
shortest decimal form instead and disagree on many values. ``format_number`` formats with
half-even rounding of the exact binary value, so its text, without grouping commas, cast back to
double is the correctly rounded result. Non-finite values pass through unrounded.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round ``x`` to ``digits`` decimals, half to even on its exact binary value."""
    finite = ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    text = F.regexp_replace(F.format_number(x, digits), ",", "")
    return F.when(finite, text.try_cast("double")).otherwise(x)
