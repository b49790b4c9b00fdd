"""Collocations against counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from domus.llm.phrases import find_collocations, frequent_prefixes
from tests.compare import assert_same_rows


def _brute(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    for lang in totals:
        scored = []
        for (own, p), a in found.items():
            inside = any(len(q) > len(p) and n >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for (other, q), n in found.items() if other == own)
            if own == lang and not inside:
                cuts = [(1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def test_collocations_equal_all_counts(spark):
    chance = random.Random(4)
    words = ["New", "york", "the", "of", "été", "a", "B", "x-1", "漢字"]
    rows = []
    for _ in range(300):
        text = "".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!"]) for _ in range(chance.randrange(40)))
        rows.append((text + chance.choice(["", "new york city is big", "to be or not to be"]), chance.choice(["en", "fr", None])))
    # A text of one repeated word, a long one, an empty one and none.
    rows += [("ha " * 50, "en"), ("of the " * 3000, "fr"), ("", "en"), (None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1L as n", "'x' as phrase", "2 as rank").repartition(5)
    for least, top in ((3, 2000), (20, 7)):
        assert_same_rows(find_collocations(docs, least=least, top=top).collect(), list(_brute(rows, least, top)))


def test_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert find_collocations(spark.createDataFrame([(None, None)], "text string, lang string")).collect() == []


def test_quicksort_counts_prefixes():
    keys = np.random.default_rng(1).integers(-1, 4, (500, 4))
    for i in range(1, 4):
        keys[keys[:, i - 1] < 0, i] = -1
    n = np.arange(500) % 3 + 1
    counts = Counter()
    for row, times in zip(keys.tolist(), n.tolist()):
        for depth in range(1, 5):
            if row[depth - 1] >= 0:
                counts[tuple(row[:depth])] += times
    got = {tuple(keys[row, :depth].tolist()): count for row, depth, count in frequent_prefixes(keys, n, 12, range(1, 5))}
    assert got == {k: c for k, c in counts.items() if c >= 12}
