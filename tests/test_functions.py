"""Column functions on literal values, including odd ones."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from domus.functions import extract_price, normalize_date, price_per_square_meter, round_half_even


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_normalize_date_cuts_any_eight_characters(spark):
    values = ["20210217", "2021-02-17", "20211399", "17.02.21", "", "2021021", "ÄÖÜ12345", None]
    expected = ["2021-02-17", "2021-02-17", "2021-13-99", "17.0-2.-21", "", "2021021", "ÄÖÜ1-23-45", None]
    assert _eval(spark, values, normalize_date) == expected


@pytest.mark.parametrize(
    "text,price",
    [
        ("500 000€/mo.", 500000.0),
        ("500000€/mo.", 500000.0),
        ("530  000", 530000.0),
        ("1,250,000", 1.0),
        ("1.250.000", 1.0),
        ("CHF 1'250'000", 1.0),
        ("1234.56", 1234.0),
        ("-500 000", 500000.0),
        ("3 rooms 500 000", 3.0),
        ("3.5 rooms, 850 000€", 3.0),
        ("500 000 - 600 000", 500000.0),
        ("1 200 000 - 1 300 000€", 1200000.0),
        ("0€", 0.0),
        ("on request", None),
        ("", None),
        ("530\t000", None),
        ("530 000 €", None),
        ("530 000 €", None),
        ("€ 530 000 ", 530000.0),
        (None, None),
    ],
)
def test_extract_price(spark, text, price):
    assert _eval(spark, [text], extract_price) == [price]


def test_price_per_square_meter_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame(
        [(100001.0, 200.0), (100003.0, 200.0), (500001.0, 40.0), (1.0, 1000.0), (500000.0, 100.0), (499999.0, 1000.0)],
        "p double, a double",
    )
    got = [r.r for r in df.select(price_per_square_meter(F.col("p"), F.col("a")).alias("r")).collect()]
    assert got == [500.0, 500.01, 12500.02, 0.0, 5000.0, 500.0]


def test_round_half_even_matches_python_round(spark):
    rng = random.Random(5)
    values = [rng.uniform(0, 30000) for _ in range(3000)]
    values += [x / 1000 for x in range(0, 30000, 5)]  # many exact and near ties
    values += [2.675, 0.125, 0.375, 1e-9, 1e22, -2.675, float("nan"), float("inf")]
    got = _eval(spark, values, round_half_even, "double")
    for v, g in zip(values, got):
        if math.isnan(v):
            assert math.isnan(g)
        else:
            assert g == round(v, 2), v


def test_white_space_class_is_pythons_isspace():
    import re

    from domus.functions.prices import WHITE_SPACE_CLASS

    python_class = re.sub(r"\\x\{([0-9A-F]+)\}", lambda m: f"\\U{int(m.group(1), 16):08x}", WHITE_SPACE_CLASS)
    listed = re.compile(f"[{python_class}]")
    for code in range(0x110000):
        ch = chr(code)
        assert bool(listed.fullmatch(ch)) == ch.isspace(), hex(code)
