"""Line removal against a plain sequential version."""

from __future__ import annotations

import random

from domus.llm.line_dedup import deduplicate_lines


def _expected(rows):
    """Texts are taken in the order of their ids; each window seen before covers its lines."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        at = [i for i, line in enumerate(lines) if line.strip(" \t\r\v\f")]
        gone = set()
        for s in range(max(1, len(at) - 2) if at else 0):
            window = tuple(lines[i] for i in at[s : s + 3])
            gone |= set(at[s : s + 3]) if window in seen else set()
            seen.add(window)
        out[doc] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_equals_the_sequential_version(spark):
    rnd = random.Random(2)
    passages = [[f"line {rnd.randrange(40)}" for _ in range(rnd.randrange(1, 7))] for _ in range(30)]
    rows = [(i, "\n".join(sum(rnd.choices([*passages, ["", "  "]], k=rnd.randrange(1, 5)), []))) for i in rnd.sample(range(10**6), 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in deduplicate_lines(docs).collect()} == _expected(rows)


def test_odd_rows(spark):
    rows = [(1, "a\nb\nc\nd", "x"), (2, "z\na\nb\nc\nd\ny", None), (2, "z\na\nb\nc\nd\ny", None), (3, None, "x"), (4, "", "x"), (5, "a\nb", "x"), (6, "a\nb", "x"), (None, "b\nc\nd", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    got = sorted(((r.doc_id, r.text, r.lines, r.gone) for r in deduplicate_lines(docs, removed="gone").collect()), key=str)
    want = [(1, "a", "x", [1, 2, 3]), (2, "z\ny", None, [1, 2, 3, 4]), (2, "z\ny", None, [1, 2, 3, 4]), (3, None, "x", []), (4, "", "x", []), (5, "a\nb", "x", []), (6, "", "x", [0, 1]), (None, "b\nc\nd", "x", [])]
    assert got == sorted(want, key=str)
    assert deduplicate_lines(docs).columns == docs.columns
    assert deduplicate_lines(docs.limit(0)).count() == 0


def test_long_passages_of_one_or_two_lines(spark):
    """Made-up lines; ``long`` and the two halves together have over fifty words, ``short`` has fifty."""
    long, short, half = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("l", 51), ("s", 50), ("h", 26)))
    texts = [f"a\n{long}\nb\n{short}\nc\n{half} 1\n\n{half} 2\nd", f"e\n{long}\nf\n{short}\ng", f"h\n{half} 1\n{half} 2\ni\n{half} 1\nj", f"k\n{long}\n{long}\nl"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [texts[0], f"e\nf\n{short}\ng", f"h\ni\n{half} 1\nj", "k\nl"]
    assert [r.text for r in sorted(deduplicate_lines(docs).collect())] == want


def test_windows_cover_all_that_three_lines_do(spark):
    rnd = random.Random(5)
    lines = [" ".join(f"{i}" for _ in range(rnd.choice((1, 20, 30, 60)))) for i in range(25)]
    rows = [(i, "\n".join(rnd.choices(lines, k=rnd.randrange(1, 3))) + "\n" + "\n".join(lines[(k := rnd.randrange(20)) : k + 5])) for i in range(60)]
    got = {r.doc_id: r.text.split("\n") for r in deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, text in _expected(rows).items():
        left = iter(text.split("\n"))
        assert all(line in left for line in got[doc] if line)
