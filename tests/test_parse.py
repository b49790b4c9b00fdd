"""Feed line tagging on hand-made lines, checked against the brute-force model.

All lines below are made up for the tests.
"""

from __future__ import annotations

import json

from domus.operators.parse import tag_feed
from domus.schema import CLEAN_COLUMNS
from tests import listing_model as M

VALID = {"id": "a1", "raw_price": "500 000€", "living_area": 100, "property_type": "house",
         "municipality": "Testwil", "scraping_date": "2021-02-17"}


def obj(**changes):
    d = dict(VALID)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d, ensure_ascii=False)


LINES = [
    obj(),
    "",
    "   ",
    "null",
    "[" + obj() + "]",
    obj()[:-5],
    obj().replace('"', "'"),
    obj() + " trailing",
    obj() + obj(),
    obj() + "]",
    obj() + ",0]}",
    obj() + "," + obj() + "]}",
    obj() + " ]x}",
    "  \t" + obj() + "  ",
    obj(id=...),
    obj(id=None),
    obj(id=12),
    obj(scraping_date=20210217),
    obj().replace('"id"', '"ID"'),
    obj(living_area="84.5"),
    obj(living_area=84),
    obj(living_area=True),
    obj(living_area="84 m²"),
    obj(living_area=0),
    obj(living_area=-10),
    obj().replace('"living_area": 100', '"living_area": NaN'),
    obj().replace('"living_area": 100', '"living_area": Infinity'),
    obj(living_area="NaN"),
    obj(municipality=""),
    obj(extra_key=[1, 2, {"x": None}]),
    obj(raw_price="on request"),
    obj(raw_price="530  000"),
    obj(raw_price="530\t000"),
    obj(raw_price="530 000"),
    obj(raw_price="530 000"),
    obj(raw_price="0€"),
    obj(raw_price="1"),
    obj(raw_price="1", living_area=1000),
    obj(raw_price="100001", living_area=200),
    obj(raw_price="499999", living_area=1000),
    obj(scraping_date="20211399"),
    obj(scraping_date="31/12/2019"),
    obj(scraping_date=""),
    obj(property_type="House "),
    '{"id": "dup", "id": 5, "raw_price": "1 000", "living_area": 10, "property_type": "x", "municipality": "m", "scraping_date": "2020"}',
    '{"id": 5, "id": "dup2", "raw_price": "1 000", "living_area": 10, "property_type": "x", "municipality": "m", "scraping_date": "2020"}',
    obj(description="ends with NaN, and Infinity inside text"),
    '{"id":"u1","raw_price":"\\u20ac 250 000","living_area":50.0,"property_type":"apartment","municipality":"Z\\u00fcrich","scraping_date":"20200101"}',
    obj() + "\r",
    obj(id={"a": 1, "b": 2}).replace('"b"', '"a"'),
    obj(living_area={"a": 1, "b": 2}).replace('"b"', '"a"'),
    obj(id={"a": 1, "b": 2}).replace('"b"', '"a"') + " {}",
    obj(extra_key={"a": 1, "b": 2}).replace('"b"', '"a"'),
    obj().replace('"living_area": 100', '"living_area": -INF'),
    obj(extra_key=1).replace('"extra_key": 1', '"extra_key": INF'),
    obj(municipality="INFWIL"),
    obj(id={"a": "it's \\ \"", "b": 2}).replace('"b"', '"a"'),
    obj(id={"a": 1, "b": 2}).replace('"b"', "'a'"),
    obj(id={"a": 1, "b": 2}).replace('"b"', '"a"').replace("Testwil", "Test\twil"),
]


def _tag(spark, lines):
    df = spark.createDataFrame([(i, "f", i, None, l) for i, l in enumerate(lines)],
                               "line_id bigint, file_name string, line_no bigint, file_modified_at timestamp, line string")
    return {r.line_id: r for r in tag_feed(df).collect()}


def test_tagging_matches_model(spark):
    got = _tag(spark, LINES)
    for i, line in enumerate(LINES):
        row, reason = M.tag_line(line)
        assert got[i].reject_reason == reason, (line, got[i].reject_reason, reason)
        if row is not None:
            for c in CLEAN_COLUMNS:
                assert got[i][c] == row[c], (line, c, got[i][c], row[c])


def test_specific_outcomes(spark):
    got = _tag(spark, LINES)
    by_line = {LINES[i]: got[i] for i in range(len(LINES))}
    assert by_line[obj(living_area="84.5")].living_area == 84.5
    assert by_line[obj(living_area=True)].living_area == 1.0
    assert by_line[obj(raw_price="100001", living_area=200)].price_per_square_meter == 500.0
    assert by_line[obj(scraping_date="20211399")].scraping_date == "2021-13-99"
    assert by_line[obj(raw_price="530 000")].reject_reason == "no_price"
    assert by_line[obj().replace('"living_area": 100', '"living_area": NaN')].reject_reason == "non_positive_measure"
    assert by_line[obj() + " trailing"].reject_reason == "malformed_json"
    assert by_line[obj(id=12)].reject_reason == "invalid_field"


def test_tagging_on_odd_table_matches_model(spark, odd_tables):
    lines = spark.read.parquet(f"{odd_tables}/feed_lines.parquet")
    got = {r.line_id: r.reject_reason for r in tag_feed(lines).select("line_id", "reject_reason").collect()}
    for r in lines.select("line_id", "line").collect():
        assert got[r.line_id] == M.tag_line(r.line)[1], r.line
