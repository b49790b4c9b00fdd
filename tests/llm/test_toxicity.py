"""Toxicity: exact nearest examples, accuracy on documents it hasn't seen, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from domus.llm.toxicity import ExampleIndex, score_toxicity


def test_nearest_examples_are_exact():
    random_ = np.random.default_rng(2)
    dense = np.where(random_.random((700, 30)) < 0.1, random_.random((700, 30)), 0)
    dense[:, -1] = 0.2
    dense[300:340] = dense[0]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    example, term = np.nonzero(dense)
    index = ExampleIndex(example, term, dense[example, term], 700, 30)
    for i in range(0, 700, 7):
        terms = np.flatnonzero(dense[i])
        near, cosine = index.nearest(terms, dense[i][terms], 15, without=i)
        every = np.delete(dense @ dense[i], i)
        least = np.sort(every)[-15]
        assert len(set(near)) == len(near) == (every >= least - 1e-9).sum() and i not in near
        assert np.allclose(cosine, (dense @ dense[i])[near]) and cosine.min() >= least - 1e-9


def _documents(n, seed):
    # Made-up words stand for insults: two fixed ones and all words with a certain start.
    chance = random.Random(seed)
    syllables = ["ba", "do", "ri", "len", "so", "mu", "ta", "ke"]
    for i in range(n):
        words = ["".join(chance.choice(syllables) for _ in range(chance.randrange(1, 5))) for _ in range(chance.randrange(30, 200))]
        toxic = i % 6 == 0
        for j in range(0, len(words), 12) if toxic else ():
            words[j] = chance.choice(["Gruntz,", "fopwit", "zoxla" + chance.choice(syllables) + chance.choice(syllables)])
        if i % 11 == 1:
            words[3] = "zoxlari"
        yield i, " ".join(words), int(toxic)


def test_unseen_documents_are_told_apart(spark):
    rows = list(_documents(1500, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int").selectExpr("*", "'x' as score", "1 as toxic", "2L as id").repartition(3)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 5], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    unseen = [(got[i].score, toxic) for i, _, toxic in rows if i % 5 == 0]
    assert all(0 <= score <= 1 for score, _ in unseen)
    assert sum((score >= 0.5) == toxic for score, toxic in unseen) >= 0.99 * len(unseen)
    assert all(e.toxic == 1 for e in got[30].evidence) and len(got[30].evidence) == 3


def test_odd_rows(spark):
    rows = list(_documents(300, 2))
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(9999, 1), (0, None), (1, 7)], "doc_id long, toxic int")
    odd = [(None, "fopwit " * 20), (1, None), (2, ""), (2, ""), (1003, "fopwit gruntz " * 20_000), (4, "\t\n"), (5, "漢字 仮名")]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + odd, "doc_id long, text string")
    got = score_toxicity(docs, labels).collect()
    assert len(got) == len(rows) + len(odd)
    scores = [r.score for r in got[-len(odd) :]]
    assert scores[0] > 0.5 and scores[4] > 0.5 and len({scores[1], scores[2], scores[3], scores[5]}) == 1 and scores[1] < 0.5
    assert {r.score for r in score_toxicity(docs, labels.where("false")).collect()} == {0.0}
    assert score_toxicity(docs.where("false"), labels).collect() == []
    assert {r.score < 0.5 for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {True}
