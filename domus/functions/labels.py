"""Report labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def date_range_label(earliest: Column, latest: Column) -> Column:
    """``'<earliest> to <latest>'``; NULL when either end is NULL."""
    return F.concat(earliest, F.lit(" to "), latest)
