"""Feed line parsing, validation and derivation.

``tag_feed`` turns each line into one row that carries the raw fields, the derived clean fields
and ``reject_reason``, the first rule the line fails, or NULL when it is accepted:

1. ``malformed_json``: the text is not exactly one JSON object.
2. ``invalid_field``: a required key is missing, null or of the wrong JSON type.
3. ``no_price``: the price text has no digit run, or a run grouped by white space other than U+0020.
4. ``non_positive_area``: the living area is zero or negative.
5. ``non_positive_measure``: price, area or rounded price per square metre is not > 0, or is NaN.

Duplicates and the publication criteria are never reasons to reject. Everything is one narrow
projection, so it runs inside a single pipelined stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from domus.functions.dates import normalize_date
from domus.functions.json_fields import (
    is_single_object,
    json_area,
    json_string,
    parse_record,
    strip_record_text,
)
from domus.functions.prices import extract_price, price_per_square_meter
from domus.operators.layout import computed_once
from domus.schema import RAW_FIELDS

MALFORMED = "malformed_json"
INVALID_FIELD = "invalid_field"
NO_PRICE = "no_price"
NON_POSITIVE_AREA = "non_positive_area"
NON_POSITIVE_MEASURE = "non_positive_measure"
REJECT_REASONS = (MALFORMED, INVALID_FIELD, NO_PRICE, NON_POSITIVE_AREA, NON_POSITIVE_MEASURE)


def scan_records(lines: DataFrame) -> DataFrame:
    """Each line with ``is_object`` and its six raw fields where they hold the right JSON type.

    Field values are NULL on lines that are not one object. Dates are not normalised here.
    """
    stripped = lines.withColumn("_text", strip_record_text(F.col("line")))
    parsed = stripped.withColumn("_rec", parse_record(F.col("_text")))
    checked = parsed.withColumn("is_object", is_single_object(F.col("_text"), F.col("_rec")))
    checked = checked.withColumn("_rec", F.when(F.col("is_object"), F.col("_rec")))
    fields: list[Column] = []
    for name in RAW_FIELDS:
        value = F.col("_rec").getField(name)
        fields.append((json_area(value) if name == "living_area" else json_string(value)).alias(name))
    return computed_once(checked.select(*lines.columns, "is_object", *fields), "feed_records_scanned")


def first_invalid_field(scanned: DataFrame) -> Column:
    """Name of the first required field that is missing or mistyped, in validation order."""
    out = F.lit(None).cast("string")
    for name in reversed(RAW_FIELDS):
        out = F.when(F.col(name).isNull(), F.lit(name)).otherwise(out)
    return out


def positive(c: Column) -> Column:
    """Strictly positive and a number: Spark orders NaN above every value, so test it explicitly."""
    return (c > 0) & ~F.isnan(c)


def derive_and_reason(df: DataFrame, *, invalid: Column, malformed: Column | None = None) -> DataFrame:
    """Add ``price``, ``price_per_square_meter``, the normalised date and ``reject_reason``."""
    area = F.col("living_area")
    with_price = df.withColumn("price", extract_price(F.col("raw_price")))
    ratio = F.when(area > 0, price_per_square_meter(F.col("price"), area))
    with_ratio = with_price.withColumn("price_per_square_meter", ratio)
    reason = (
        F.when(F.col("price").isNull(), F.lit(NO_PRICE))
        .when(area <= 0, F.lit(NON_POSITIVE_AREA))
        .when(
            ~(positive(F.col("price")) & positive(area) & F.coalesce(positive(F.col("price_per_square_meter")), F.lit(False))),
            F.lit(NON_POSITIVE_MEASURE),
        )
    )
    reason = F.when(invalid, F.lit(INVALID_FIELD)).otherwise(reason)
    if malformed is not None:
        reason = F.when(malformed, F.lit(MALFORMED)).otherwise(reason)
    return with_ratio.withColumn("reject_reason", reason).withColumn(
        "scraping_date", normalize_date(F.col("scraping_date"))
    )


def tag_feed(lines: DataFrame) -> DataFrame:
    """Every feed line with its clean fields and ``reject_reason`` (NULL when accepted)."""
    scanned = scan_records(lines)
    invalid = first_invalid_field(scanned).isNotNull()
    return derive_and_reason(scanned, invalid=invalid, malformed=~F.col("is_object"))


def accepted(tagged: DataFrame) -> DataFrame:
    """Tagged rows that no rule rejects."""
    return tagged.where(F.col("reject_reason").isNull())


def rejected(tagged: DataFrame) -> DataFrame:
    """Tagged rows with a reject reason."""
    return tagged.where(F.col("reject_reason").isNotNull())


def tag_partner_rows(rows: DataFrame) -> DataFrame:
    """Partner deliveries with clean fields and ``reject_reason``; a NULL in any listing column is invalid."""
    invalid = F.lit(False)
    for name in RAW_FIELDS:
        invalid = invalid | F.col(name).isNull()
    return computed_once(derive_and_reason(rows, invalid=invalid), "partner_rows_tagged")
