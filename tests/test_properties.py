"""Property-based checks of price extraction and line tagging against the brute-force model.

Every generated string is made up by the test.
"""

from __future__ import annotations

import json
import os

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from domus.functions.prices import extract_price
from domus.operators.parse import tag_feed
from tests import listing_model as M

_PIECES = st.sampled_from(
    ["0", "1", "5", "9", "12", "000", " ", "  ", "\t", " ", " ", " ", "\x1c", "€", "CHF", "'", ",", ".", "-", "/mo.", "ab ", "on request", "٣", "x"]
)
_PRICE_TEXT = st.lists(_PIECES, max_size=12).map("".join)

SETTINGS = settings(
    max_examples=int(os.environ.get("DOMUS_PROPERTY_EXAMPLES", "25")), deadline=None, suppress_health_check=list(HealthCheck)
)


@SETTINGS
@given(st.lists(_PRICE_TEXT, min_size=1, max_size=40))
def test_extract_price_matches_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.p for r in df.select("i", extract_price(F.col("t")).alias("p")).orderBy("i").collect()]
    assert got == [M.extract_price(t) for t in texts]


_VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-10, 10**6), st.floats(allow_nan=False, allow_infinity=False, width=32),
    _PRICE_TEXT, st.sampled_from(["84.5", " 84 ", "1e3", "84 m²", "", "20210217", "2021-02-17", "17/02/2021"]),
)
_KEYS = st.sampled_from(["id", "raw_price", "living_area", "property_type", "municipality", "scraping_date", "ID", "rooms"])


def _line(pairs, tail):
    body = ", ".join(f"{json.dumps(k)}: {json.dumps(v, ensure_ascii=False)}" for k, v in pairs)
    return "{" + body + "}" + tail


@SETTINGS
@given(st.lists(st.tuples(st.lists(st.tuples(_KEYS, _VALUES), max_size=9), st.sampled_from(["", " ", "x", "}", ",{}", "\t"])), min_size=1, max_size=30))
def test_tagging_matches_model(spark, specs):
    lines = [_line(pairs, tail) for pairs, tail in specs]
    df = spark.createDataFrame(
        [(i, "f", i, None, l) for i, l in enumerate(lines)],
        "line_id bigint, file_name string, line_no bigint, file_modified_at timestamp, line string",
    )
    got = {r.line_id: r for r in tag_feed(df).collect()}
    for i, line in enumerate(lines):
        row, reason = M.tag_line(line)
        assert got[i].reject_reason == reason, line
        if row:
            assert got[i].price_per_square_meter == row["price_per_square_meter"], line
            assert got[i].scraping_date == row["scraping_date"], line
