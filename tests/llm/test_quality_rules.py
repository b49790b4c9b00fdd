"""Rule statistics against a plain version, and verdicts on made-up good and junk texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from domus.llm.quality_rules import STATISTICS, fit_quality_model, judge_quality, keep_good, rule_statistics, text_statistics


def _plain(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_statistics_equal_the_plain_version():
    rnd = random.Random(1)
    texts = ["".join(rnd.choices(["a", "b ", " c", "\n", "\t", "é#", "|", " ", "word ", "\n \n"], k=rnd.choice((0, 5, 60, 300)))) for _ in range(300)]
    texts += [None, "", " ", "a b c d e f g h " * 3, "x " * 40, "a b c d e f g h", "one\ntwo\none\n\n\none"]
    got = text_statistics(pa.array(texts))[:, : len(STATISTICS)].tolist()
    assert got == [_plain(t) for t in texts]


def _made_up(seed):
    """Made-up prose, shouted, symbol-ridden and stuttering texts, with labels for half of them."""
    rnd, docs, labels = random.Random(seed), [], []
    for i in range(600):
        words = ["".join(rnd.choices("abcdefgh", k=rnd.randrange(2, 9))) for _ in range(rnd.randrange(25, 300))]
        kind = rnd.choice(("good",) * 12 + ("loud", "symbols", "twice"))
        text = {"good": " ".join, "loud": lambda w: "!! ".join(w).upper(), "symbols": "### ".join, "twice": lambda w: " ".join(x for x in w for _ in "ab")}[kind](words)
        docs.append((i, text, kind))
        labels += [(i, int(kind == "good"), 0)] if i % 2 else []
    return docs, labels


def test_junk_goes_and_good_documents_stay(spark):
    docs, labels = _made_up(3)
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string, n_words string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kinds = {r.doc_id: r.n_words for r in docs.collect()}
    kept = {r.doc_id for r in judge_quality(docs, labels).collect() if r.kept}
    assert {i for i, k in kinds.items() if k == "good"} - kept == set()
    assert sum(kinds[i] != "good" for i in kept) <= 0.1 * sum(k != "good" for k in kinds.values())
    assert {r.doc_id for r in keep_good(docs, labels).collect()} == kept


def test_a_sample_of_the_labelled_documents_is_enough_to_fit(spark):
    docs, labels = _made_up(5)
    kinds = {i: kind for i, _, kind in docs}
    statistics = rule_statistics(spark.createDataFrame(docs, "doc_id long, text string, kind string"))
    model = fit_quality_model(statistics, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), fit_rows=100)
    rows = statistics.toPandas()
    rejected = {i for i, kept in zip(rows.doc_id, model.accepts(rows.drop(columns="doc_id").to_numpy())) if not kept}
    assert not any(kinds[i] == "good" for i, _, _ in labels if i in rejected)
    assert len(rejected) >= 0.8 * sum(kind != "good" for kind in kinds.values())


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, None, None), (2, "", "x"), (None, text, "x"), (4, text, None), (4, text, None), (5, "z " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    odd = spark.createDataFrame([(None, 1), (4, None), (4, 7), (99, 1)], "doc_id long, quality int")
    for labels in (none, odd):
        got = sorted(((r.doc_id, r.base_failed, r.kept) for r in judge_quality(docs, labels).collect()), key=str)
        assert got == sorted([(1, True, False), (2, True, False), (None, False, True), (4, False, True), (4, False, True), (5, True, False)], key=str)
    assert judge_quality(docs.limit(0), odd).count() == 0
    assert keep_good(docs, none).columns == docs.columns


def test_a_phrase_between_new_lines_goes(spark):
    """Made-up texts; in every tenth, each second line is the same short phrase."""
    rnd = random.Random(8)
    docs = []
    for i in range(400):
        lines = [" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(6)) for _ in range(20)]
        docs.append((i, "\n".join(f"{line}\nread more" if i % 10 == 0 else line for line in lines)))
    labels = [(i, int(i % 10 > 0)) for i in range(200)]
    got = judge_quality(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert not any(r.base_failed for r in got) and {r.doc_id for r in got if not r.kept} == set(range(0, 400, 10))


def test_milder_junk_goes(spark):
    """Made-up texts: in some a third of the words ends in signs, in others bars part the words."""
    rnd, docs = random.Random(6), []
    for i in range(600):
        words = ["".join(rnd.choices("abcdefgh", k=rnd.randrange(2, 9))) for _ in range(rnd.randrange(40, 300))]
        if i % 12 == 0:
            words = [w + "$$$" if rnd.random() < 1 / 3 else w for w in words]
        docs.append((i, (" | " if i % 12 == 6 else " ").join(words)))
    labels = [(i, int(i % 6 > 0)) for i in range(300)]
    got = judge_quality(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(0, 600, 6))
