"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from domus.llm import near_duplicates as nd
from domus.operators.components import connected_components

SCHEMA = "doc_id long, text string, kept string"


def _sets(text):
    words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows, percent):
    sets = [_sets(r[1]) for r in rows]
    part = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    least = {}
    for r, p in zip(rows, part):
        least[p] = min(least.get(p, r[0]), r[0])
    return {r[0]: (len(s), least[p]) for r, s, p in zip(rows, sets, part)}


def _corpus(seed):
    """Made-up texts: families of a text and copies with a few changed words, and unrelated texts."""
    rnd, rows = random.Random(seed), []
    for _ in range(25):
        base = [f"w{rnd.randrange(5000)}" for _ in range(rnd.choice((8, 60, 200)))]
        for _ in range(rnd.choice((1, 2, 12))):
            copy = list(base)
            for _ in range(rnd.choice((0, 0, 1, 2, 4))):
                copy[rnd.randrange(len(copy))] = f"x{rnd.randrange(10**6)}"
            rows.append(" ".join(copy))
    ids = rnd.sample(range(-50, 10**6), len(rows))
    return [(i, t, "own column") for i, t in zip(ids, rows)]


@pytest.mark.parametrize("block_bytes", [nd.BLOCK_BYTES, 3000])
def test_groups_equal_the_comparison_of_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(nd, "BLOCK_BYTES", block_bytes)
    rows = _corpus(5) + [(10**7, "One two THREE", ""), (10**7 + 1, "one\ttwo\nthree ", ""), (10**7 + 2, "one two", ""), (10**7 + 3, "É é", ""), (10**7 + 4, "é é", "")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _expected(rows, 85)


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", None), (3, " \n", None), (None, "a b c d e f", None), (7, "a b c d e f", None), (7, "a b c d e f", None), (None, "z", None)]
    got = sorted(map(str, nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).drop("text_hash").collect()))
    want = [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (None, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True), (None, 1, None, True)]
    assert got == sorted(f"Row(doc_id={a}, n_shingles={b}, component_id={c}, kept={d})" for a, b, c, d in want)
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_banding_misses_fewer_than_one_in_a_million():
    for percent in (50, 80, 85, 95):
        rows, bands = nd.banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 1e-6


def test_signature_agreement_estimates_similarity():
    rnd = np.random.default_rng(1)
    pool = rnd.integers(0, 2**63, 1200, dtype=np.uint64)
    both = nd.signatures(np.concatenate((np.sort(pool[:1000]), np.sort(pool[200:]))), np.array([0, 1000, 2000]), 2000)
    assert abs((both[0] == both[1]).mean() - 800 / 1200) < 0.05


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(100, 160)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 160), 1000]}
