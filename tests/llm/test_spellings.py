"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from domus.llm.spellings import count_words, near_words, signatures, spelling_variants
from tests.compare import assert_same_rows


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _changed(word, chance):
    i, letter = chance.randrange(len(word)), chance.choice("abcèß")
    return chance.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])


def _brute(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        yield w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])


def test_variants_equal_a_comparison_of_all_words(spark):
    # Made-up words, with misspellings, misspellings of these, anagrams and letters outside ASCII.
    chance = random.Random(3)
    bases = ["".join(chance.choice("abcdeèß") for _ in range(chance.randrange(7, 12))) for _ in range(60)] + ["aaaaaaaa", "abababab", "Überßicht"]
    words = []
    for base in bases:
        one = _changed(base, chance)
        words += [base] * 220 + [one] * 21 + [_changed(one, chance)] * 2 + [_changed(base, chance) for _ in range(20)] * 2 + ["".join(chance.sample(base, len(base)))] * 3
    chance.shuffle(words)
    texts = [chance.choice([" ", "-", "1", "\n"]).join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "中文 short"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text", "'x' as word", "1 as n").repartition(4)
    expected = list(_brute(texts))
    assert sum(root not in (form, word) for word, form, root, *_ in expected) > 10
    assert_same_rows(spelling_variants(docs).collect(), expected)


def test_signatures_of_near_words_meet():
    chance = random.Random(8)
    for _ in range(300):
        a = "".join(chance.choice("abcde") for _ in range(chance.randrange(7, 14)))
        b = _changed(a, chance)
        if a != b:
            a, b = sorted((a, b), key=len)
            found = signatures(pa.array([a, b]))
            half = found.shape[1] // 2
            assert set(found[0, :half]) & set(found[1, half * (len(b) - len(a)) :])


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("once upon sometime",)], "text string")
    assert spelling_variants(docs).collect() == [] and spelling_variants(docs.where("false")).collect() == []
    assert near_words(count_words(docs, least=1)).collect() == []
