"""Declared schemas, publication criteria and the required-columns check.

Every input is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F, types as T

# The raw listing fields every feed record must carry, in validation order.
RAW_FIELDS = ("id", "raw_price", "living_area", "property_type", "municipality", "scraping_date")

# The clean listing layout, in stored order.
CLEAN_COLUMNS = (
    "id",
    "scraping_date",
    "property_type",
    "municipality",
    "price",
    "living_area",
    "price_per_square_meter",
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("scraping_date", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("living_area", T.DoubleType()),
        T.StructField("price_per_square_meter", T.DoubleType()),
    ]
)

# A clean listing with the file and line that it was loaded from.
POSITIONED_SCHEMA = T.StructType(
    [CLEAN_SCHEMA["id"], T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *CLEAN_SCHEMA.fields[1:]]
)

# One row per line of a crawl file, with its position.
FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("file_modified_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed partner deliveries.
LISTING_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("delivery_seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("raw_price", T.StringType()),
        T.StructField("living_area", T.DoubleType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("scraping_date", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

FILTER_SETS_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("min_price_per_sqm", T.DoubleType()),
        T.StructField("max_price_per_sqm", T.DoubleType()),
        T.StructField("property_types", T.ArrayType(T.StringType())),
        T.StructField("min_date", T.StringType()),
        T.StructField("top_k", T.IntegerType()),
    ]
)

# Statistics layouts.
TYPE_STATS_COLUMNS = (
    "property_type",
    "count",
    "avg_price",
    "avg_area",
    "avg_price_per_sqm",
    "min_price_per_sqm",
    "max_price_per_sqm",
)


@dataclass(frozen=True)
class Criteria:
    """Publication criteria. A listing is published when all three hold.

    The price per square metre lies between the bounds, both included; the property type equals
    one of ``property_types`` exactly; the scrape date, compared as text, is after ``min_date``.
    """

    min_price_per_sqm: float = 500.0
    max_price_per_sqm: float = 15000.0
    property_types: tuple[str, ...] = field(default=("apartment", "house"))
    min_date: str = "2020-03-05"
    top_k: int = 10


DEFAULT_CRITERIA = Criteria()


class MissingColumnsError(ValueError):
    """Raised when a table to be written lacks required columns or has them with the wrong type."""


def required_column_report(df: DataFrame, schema: T.StructType = CLEAN_SCHEMA) -> list[tuple[str, bool, bool]]:
    """For each required column: (name, present, present with the required type). Extra columns are ignored."""
    have = {f.name: f.dataType for f in df.schema.fields}
    return [(f.name, f.name in have, have.get(f.name) == f.dataType) for f in schema.fields]


def require_columns(df: DataFrame, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Refuse a table that lacks any required column; return it projected to the required layout."""
    report = required_column_report(df, schema)
    missing = [name for name, present, _ in report if not present]
    if missing:
        raise MissingColumnsError(f"missing required columns {missing}; required {[f.name for f in schema.fields]}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
