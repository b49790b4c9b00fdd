"""Price extraction from free text and price per square metre.

A price is the first run of the text that starts and ends with a digit 0-9 and holds only digits
and white space: ``530 000€/mo.`` gives 530000, ``CHF 1'250'000`` gives 1 (the apostrophe ends the
run), ``-500 000`` gives 500000 (the sign is not part of the run) and ``1 200 000 - 1 300 000`` gives
1200000. Ordinary spaces (U+0020) are removed from the run. A run grouped by any other white space
(a tab, a no-break space) is no price at all, rather than being cut short at the first group.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from domus.functions.rounding import round_half_even

# The Unicode white-space characters, as Python's str.isspace() lists them: the ASCII controls
# U+0009..U+000D and U+001C..U+001F, space, next line, no-break space, ogham space mark, the
# spaces U+2000..U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space. Listed as ranges for java.util.regex classes.
WHITE_SPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

_PRICE_RUN = rf"[0-9](?:[0-9{WHITE_SPACE_CLASS}]*[0-9])?"


def extract_price(raw_price: Column) -> Column:
    """The price in ``raw_price`` as a double, or NULL when there is none."""
    digits = F.regexp_replace(F.regexp_extract(raw_price, _PRICE_RUN, 0), " ", "")
    # The run holds only digits and white space and starts and ends with a digit, so once the
    # spaces are gone the cast fails exactly when other white space is left, or the run is empty.
    return digits.try_cast("double")


def price_per_square_meter(price: Column, living_area: Column) -> Column:
    """Price divided by area, rounded half-even to cents; NULL when the area is zero."""
    return round_half_even(F.try_divide(price, living_area))
