"""Publication and de-duplication rules on hand-made feeds. All lines are made up for the tests."""

from __future__ import annotations

import json

from domus.operators.filters import apply_criteria
from domus.plans.feed import clean_rows, first_in_source_order, tagged_lines
from domus.schema import CLEAN_COLUMNS


def _line(id_, price="500 000€", area=100, kind="house", date="2021-02-17"):
    return json.dumps({"id": id_, "raw_price": price, "living_area": area, "property_type": kind,
                       "municipality": "Testwil", "scraping_date": date})


def _feed(spark, lines):
    rows = [(i + 1, "crawl/f.jsonl", i + 1, None, l) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, file_modified_at timestamp, line string")


def _published_ids(spark, lines):
    loaded = first_in_source_order(clean_rows(tagged_lines(_feed(spark, lines))))
    return sorted(r.id for r in apply_criteria(loaded.select(*CLEAN_COLUMNS)).collect())


def test_bounds_dates_and_types(spark):
    lines = [
        _line("lo", price="50000"), _line("hi", price="1500000"),
        _line("below", price="49999"), _line("above", price="1500001"),
        _line("rounded", price="499999", area=1000),
        _line("cutoff", date="2020-03-05"), _line("compact", date="20200306"),
        _line("slash-old", date="31/12/2019"), _line("slash-new", date="17/02/2021"),
        _line("cap", kind="House"), _line("studio", kind="studio"),
    ]
    assert _published_ids(spark, lines) == ["compact", "hi", "lo", "rounded", "slash-old"]


def test_first_row_wins_before_filters(spark):
    lines = [
        _line("far", price="600 000"), _line("x1"), _line("x2"), _line("far", price="700 000"),
        _line("zero-first", area=0), _line("zero-first", price="400 000"),
        _line("studio-first", kind="studio"), _line("studio-first"),
    ]
    loaded = {r.id: r for r in first_in_source_order(clean_rows(tagged_lines(_feed(spark, lines)))).collect()}
    assert loaded["far"].price == 600000.0
    assert loaded["zero-first"].price == 400000.0  # a rejected line never claims its id
    assert loaded["studio-first"].property_type == "studio"
    assert "studio-first" not in _published_ids(spark, lines)


def test_empty_type_list_selects_nothing(spark):
    from domus.schema import Criteria

    loaded = first_in_source_order(clean_rows(tagged_lines(_feed(spark, [_line("a"), _line("b")]))))
    assert apply_criteria(loaded.select(*CLEAN_COLUMNS), Criteria(property_types=())).count() == 0
