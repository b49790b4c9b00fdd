"""Test items found inside documents against a brute-force comparison."""

from __future__ import annotations

import random

import pytest

from domus.llm import decontamination
from domus.llm.decontamination import contaminated


def _grams(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def _expected(docs, items):
    out = []
    for d, text in docs:
        for i, item in items:
            n = min(5, len((item or "").split()))
            want = _grams(item, n) if n else set()
            both = len(want & _grams(text, n)) if n else 0
            if want and 5 * both >= 4 * len(want):
                out.append((d, i, len(want), both))
    return sorted(out, key=str)


@pytest.mark.parametrize("broadcast_rows", [decontamination.BROADCAST_ROWS, 0])
def test_equals_the_comparison_of_all_pairs(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    rnd = random.Random(6)
    items = [(i, " ".join(f"W{rnd.randrange(900)}" for _ in range(rnd.choice((1, 3, 5, 6, 15, 40, 59))))) for i in range(40)]
    docs = []
    for d in range(150):
        words = [f"w{rnd.randrange(900)}" for _ in range(rnd.choice((0, 20, 3000)))]
        for _, item in rnd.choices(items, k=2):
            part = item.split()
            for _ in range(rnd.choice((0, 1, 2))):
                part[rnd.randrange(len(part))] = "changed"
            at = rnd.randrange(len(words) + 1)
            words[at:at] = part
        docs.append((d, " ".join(words)))
    got = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r)[:4] for r in got.collect()), key=str) == _expected(docs, items)


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "one two three four five six"), (1, "one two three four five six"), (2, None), (3, " "), (None, "seven")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x ONE two\nthree four five six y", 0), (1, "x ONE two\nthree four five six y", 0), (None, "seven", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, item_id int")
    got = sorted((tuple(r)[:4] for r in contaminated(docs, items).collect()), key=str)
    assert got == sorted([(1, 1, 2, 2), (1, 1, 2, 2), (None, None, 1, 1)], key=str)
    assert contaminated(docs.limit(0), items).count() == contaminated(docs, items.limit(0)).count() == 0
