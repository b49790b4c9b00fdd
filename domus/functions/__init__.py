"""Column expressions: pure functions from Columns to Columns, evaluated inside Spark's codegen."""

from domus.functions.dates import normalize_date
from domus.functions.labels import date_range_label
from domus.functions.prices import extract_price, price_per_square_meter
from domus.functions.rounding import round_half_even

__all__ = [
    "date_range_label",
    "extract_price",
    "normalize_date",
    "price_per_square_meter",
    "round_half_even",
]
