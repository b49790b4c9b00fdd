"""Clean-feed building blocks shared by the jobs and the queries.

Source order is (``file_name``, ``line_no``): crawl order. Landing order is (``file_modified_at``,
``file_name``, ``line_no``): the order in which files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from domus.operators.dedup import first_per_key
from domus.operators.layout import computed_once
from domus.operators.parse import accepted, rejected, tag_feed
from domus.schema import CLEAN_COLUMNS

SOURCE_ORDER = ("file_name", "line_no")
LANDING_ORDER = ("file_modified_at", "file_name", "line_no")
POSITION = ("line_id", "file_name", "line_no", "file_modified_at")


def _positions(df: DataFrame) -> list[str]:
    return [c for c in POSITION if c in df.columns]


def tagged_lines(lines: DataFrame, *, keep_line: bool = True) -> DataFrame:
    """Every line with its position columns, clean fields and ``reject_reason``.

    The raw text is kept only on rejects. Position columns the input lacks are simply not carried,
    so a report that needs no ``line_id`` or landing time never reads them.
    """
    pos = _positions(lines)
    tagged = tag_feed(lines.select(*pos, "line"))
    cols = [*pos, *CLEAN_COLUMNS, "reject_reason"]
    if keep_line:
        cols.append(F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias("line"))
    # Observing the outcome also keeps later filters on it above the parse: a filter pushed below
    # the projections would inline the whole derivation into one condition, evaluated per reference.
    return computed_once(tagged.select(*cols), "feed_lines_tagged")


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Accepted lines with their position and the clean listing columns."""
    return accepted(tagged).select(*_positions(tagged), *CLEAN_COLUMNS)


def reject_rows(tagged: DataFrame) -> DataFrame:
    """Rejected lines as the quarantine stores them."""
    return rejected(tagged).select("line_id", "file_name", "line_no", "line", "reject_reason")


def first_in_source_order(rows: DataFrame) -> DataFrame:
    """The first accepted row of each id in crawl order, with its position."""
    pos = _positions(rows)
    return first_per_key(rows, "id", SOURCE_ORDER, columns=[*pos, *CLEAN_COLUMNS]).select(*pos, *CLEAN_COLUMNS)


def first_in_landing_order(rows: DataFrame) -> DataFrame:
    """The first accepted row of each id in landing order, with its position."""
    pos = _positions(rows)
    return first_per_key(rows, "id", LANDING_ORDER, columns=[*pos, *CLEAN_COLUMNS]).select(*pos, *CLEAN_COLUMNS)
