"""Patterns against plain regular expressions, the tagger's gradient, and what it adds.

All addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import random
import re

import numpy as np

from domus.llm.personal_data import PATTERN_KINDS, find_personal_data, find_spans, pattern_spans, trained_tagger, valid
from domus.llm.sequence_tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_patterns_equal_the_plain_expressions():
    rnd = random.Random(9)
    parts = ["a", "@", ".", "1", "25", "300", "+", " ", "-", "(", ")", "é", "%", "a@b.c", "1.2.3.4", "4111111111111111", "+1 (555) 123-4567", "x" * 70, "\n"]
    for _ in range(4000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(14)))
        want = [(m.start(), k, m.end()) for k, kind in enumerate(PATTERN_KINDS) for m in re.finditer(PLAIN[kind], text) if valid(kind, m[0])]
        assert pattern_spans(text) == sorted(want), repr(text)


def test_numbers_decide():
    assert valid("ip", "1.2.3.255") and not valid("ip", "1.2.3.256") and not valid("ip", "1.2.3." + "9" * 5000)
    assert valid("card", "4111 1111 1111 1111") and not valid("card", "4111 1111 1111 1112") and not valid("card", "0" * 20)
    assert valid("phone", "+1 234-567-89") and not valid("phone", "+1 234-567-8")


def test_gradient_of_the_tagger():
    tagger, rnd = Tagger(5, 3, size=4), np.random.default_rng(0)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    codes, tags = rnd.integers(0, 5, (3, 7)), rnd.integers(0, 3, (3, 7))
    _, gradient = tagger.loss_and_gradient(codes, tags)
    for k, w in tagger.weights.items():
        at = tuple(rnd.integers(0, n) for n in w.shape)
        losses = []
        for step in (1e-5, -2e-5):
            w[at] += step
            losses.append(tagger.loss_and_gradient(codes, tags)[0])
        w[at] += 1e-5
        assert abs((losses[0] - losses[1]) / 2e-5 - gradient[k][at]) < 1e-6


def test_the_tagger_adds_other_forms_and_leaves_clean_text_alone():
    text = "ring (017) 555-7713 or 0171 555 7713 before noon; " + "nothing to see here, " * 20 + "or write to a.b@example.org or (018) 555-1234."
    patterns, spans = find_spans([text], trained_tagger())[0]
    assert [text[a:b] for a, _, b in patterns] == ["a.b@example.org"] and set(patterns) <= set(spans)
    assert {"(017) 555-7713", "0171 555 7713", "(018) 555-1234"} & {text[a:b] for a, _, b in spans}
    rnd = random.Random(3)
    clean = [" ".join(rnd.choice(["word", "two", "1999", "2020-01-02", "v1.2", 'name = "value2"', "12:30"]) + " and" for _ in range(100)) for _ in range(50)]
    assert sum(len(s) for _, s in find_spans(clean, trained_tagger())) == 0


def test_secrets_are_found_whole():
    rnd = random.Random(5)
    for length in (24, 40, 64):
        secrets = ["".join(rnd.choices("0123456789abcdef", k=length)) for _ in range(40)]
        text = " and then ".join(f'some words token = "{x}"' for x in secrets)
        patterns, spans = find_spans([text], trained_tagger())[0]
        found = [text[a:b] for a, k, b in spans if k == len(PATTERN_KINDS)]
        assert set(found) <= set(secrets) and len(found) >= 38 and set(patterns) <= set(spans)


def test_odd_rows(spark):
    rows = [(1, None, ""), (2, "", ""), (None, "é 1.2.3.4", ""), (3, "x 1.2.3.4", ""), (3, "x 1.2.3.4", ""), (4, "1" * 300_000 + "@" * 1000 + "a" * 300_000 + "@b.c", "")]
    got = sorted(((r.doc_id, [tuple(s) for s in r.patterns]) for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()), key=str)
    ip = [("ip", 2, 9)]
    assert got == sorted([(1, []), (2, []), (None, ip), (3, ip), (3, ip), (4, [("email", 301_000, 601_004)])], key=str)
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
