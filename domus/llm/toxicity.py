"""Toxicity of documents, by votes of the most similar labelled examples.

Words and word starts that are far more frequent in toxic examples than chance allows are the terms.
Each example is a TF-IDF vector of its terms, with one more coordinate for the rest of its words, so
that one doubtful word weighs less in a long text. An inverted index holds the examples in blocks and,
for each term, the greatest weight in each block. The sums of these bound the cosine of a block's
examples, so blocks that can't hold a nearest one are never opened, and the result is still exact.

The nearest examples vote, close ones with more weight. How often examples with such a vote of the
others are toxic gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from domus.llm.words import slices, split_words

STARTS = (4, 5, 6, 7)
NEAREST = 15
BLOCK = 64
EXAMPLES = 8_000
TERMS = 4_000
MIN_DOCS = 4
# Standard deviations by which the toxic examples with a term exceed their expected number.
MIN_EXCESS = 5.0
REST_WEIGHT = 2.0


def _text_terms(texts: pa.Array, wanted: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Words and word starts of each text: text, term and count, the texts' numbers of words, and the terms.

    With ``wanted``, terms are positions in it and others are left out.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\pN]+", " ")
    words = split_words(letters)
    sizes = np.diff(words.starts)
    length = pc.utf8_length(words.distinct)
    starts = [pc.if_else(pc.greater(length, k), pc.utf8_slice_codeunits(words.distinct, 0, k), None) for k in STARTS]
    every = pa.concat_arrays([words.distinct, *starts])
    if wanted is None:
        encoded = every.dictionary_encode()
        terms, codes = encoded.dictionary, encoded.indices
    else:
        terms, codes = wanted, pc.index_in(every, wanted)
    codes = pc.fill_null(codes, -1).to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(STARTS) + 1, len(words.distinct))
    owner = np.repeat(np.arange(len(texts)), sizes)
    used = np.flatnonzero((codes >= 0).any(axis=0)[words.codes]) if len(owner) else np.zeros(0, np.int64)
    found, owner = codes[:, words.codes[used]], np.tile(owner[used], len(codes))
    keys = (owner * (len(terms) + 1) + found.ravel())[found.ravel() >= 0]
    keys, n = np.unique(keys, return_counts=True)
    text, term = np.divmod(keys, len(terms) + 1)
    return text, term, n, sizes, terms


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, and which range each belongs to."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[which], which


class ExampleIndex:
    """Unit vectors of examples as an inverted index in blocks of ``BLOCK`` examples.

    ``begin[t, b]`` is where the entries of term ``t`` in block ``b`` begin, ``most[t, b]`` the greatest
    of their weights.
    """

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, examples: int, terms: int):
        self.examples, self.blocks = examples, -(-examples // BLOCK)
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        cells = term[order] * self.blocks + self.example // BLOCK
        self.begin = np.searchsorted(cells, np.arange(terms * self.blocks + 1))
        self.most = np.zeros(terms * self.blocks)
        np.maximum.at(self.most, cells, self.weight)
        self.most = self.most.reshape(terms, self.blocks)

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Examples that are at least as similar as the ``k``-th nearest one, and their cosines."""
        bound = weight @ self.most[term]
        ranked = np.argsort(-bound, kind="stable")
        first = max(4, -(-2 * k // BLOCK))
        near, cosine = self._open(term, weight, ranked[:first], without)
        least = np.partition(cosine, -k)[-k] if len(cosine) >= k else -1.0
        # Sums of the same numbers in another order may differ in the last digits.
        rest = ranked[first:][bound[ranked[first:]] >= least - 1e-9]
        if len(rest):
            more = self._open(term, weight, rest, without)
            near, cosine = np.concatenate((near, more[0])), np.concatenate((cosine, more[1]))
            least = np.partition(cosine, -k)[-k] if len(cosine) >= k else -1.0
        kept = cosine >= least - 1e-9
        return near[kept], cosine[kept]

    def _open(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray, without: int) -> tuple[np.ndarray, np.ndarray]:
        cells = term[:, None] * self.blocks + blocks
        at, cell = _ranges(self.begin[cells].ravel(), self.begin[cells + 1].ravel())
        place = np.full(self.blocks, -1)
        place[blocks] = np.arange(len(blocks))
        own = self.example[at]
        sums = np.bincount(place[own // BLOCK] * BLOCK + own % BLOCK, self.weight[at] * weight[cell // len(blocks)], len(blocks) * BLOCK)
        near = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        real = (near < self.examples) & (near != without)
        return near[real], sums[real]


def _rising(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function of x that is closest to y: the least x of each step and its value."""
    steps: list[list[float]] = []
    for value in np.unique(x):
        own = y[x == value]
        steps.append([value, own.sum(), len(own)])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, total, n = steps.pop()
            steps[-1][1] += total
            steps[-1][2] += n
    return np.array([s[0] for s in steps]), np.array([(s[1] + 0.5) / (s[2] + 1) for s in steps])


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples with their ids and labels, the terms with their weights, and the scores of votes."""

    terms: pa.Array
    idf: np.ndarray
    index: ExampleIndex | None
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    scores: np.ndarray

    def vectors(self, text: np.ndarray, term: np.ndarray, n: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors as text, term and weight; the last term stands for the rest of the words."""
        text = np.concatenate((text, np.arange(len(sizes))))
        weight = np.concatenate(((1 + np.log(n)) * self.idf[term], REST_WEIGHT * np.log(sizes + 10.0)))
        term = np.concatenate((term, np.full(len(sizes), len(self.idf))))
        weight /= np.sqrt(np.bincount(text, weight**2, len(sizes)))[text]
        order = np.lexsort((term, text))
        return text[order], term[order], weight[order]

    def vote(self, term: np.ndarray, weight: np.ndarray, without: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """The share of toxic ones among the nearest examples by their weight, and these examples with their cosines."""
        near, cosine = self.index.nearest(term, weight, NEAREST, without)
        power = 1 / (1.1 - cosine)
        return round(float(power @ self.toxic[near] / power.sum()), 6), near, cosine

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Score of each text, and up to three of its nearest examples."""
        text, term, n, sizes, _ = _text_terms(texts, self.terms)
        text, term, weight = self.vectors(text, term, n, sizes)
        starts = np.searchsorted(text, np.arange(len(sizes) + 1))
        score, evidence = np.empty(len(sizes)), []
        plain = None
        for i in range(len(sizes)):
            own = slice(starts[i], starts[i + 1])
            if starts[i + 1] - starts[i] == 1 and plain:
                # All texts without terms are the same vector.
                found = plain
            else:
                vote, near, cosine = self.vote(term[own], weight[own])
                best = np.lexsort((self.ids[near], -np.round(cosine, 9)))[:3]
                found = vote, [{"id": int(self.ids[near[j]]), "similarity": float(cosine[j]), "toxic": int(self.toxic[near[j]])} for j in best]
                plain = found if starts[i + 1] - starts[i] == 1 else plain
            score[i] = found[0]
            evidence.append(found[1])
        return self.scores[np.maximum(np.searchsorted(self.votes, score, side="right") - 1, 0)], evidence


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", examples: int = EXAMPLES) -> ToxicityModel | None:
    """Choose terms and index examples; None without labelled texts.

    ``labels`` has the id column and toxic (1 or 0); other values are ignored. At most ``examples`` labelled
    documents are used, taken by a hash of their id, and at most ``TERMS`` terms, so the model is of
    bounded size.
    """
    known = labels.where("toxic in (0, 1)").groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(examples)
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    drawn = source.where("text is not null").join(F.broadcast(known), "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, term, _, sizes, terms = _text_terms(part.column("text"))
                toxic = part.column("toxic").to_numpy()
                n, bad = np.bincount(term, minlength=len(terms)), np.bincount(term, toxic[text], len(terms))
                every = pa.concat_arrays([terms.cast(pa.string()), pa.nulls(1, pa.string())])
                yield pa.RecordBatch.from_arrays([every, pa.array(np.append(n, len(sizes))), pa.array(np.append(bad, toxic.sum()).astype(np.int64))], names=["term", "n", "bad"])

    # The row without a term counts the examples.
    counts = drawn.mapInArrow(count, "term string, n long, bad long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).checkpoint()
    whole = counts.where("term is null").first()
    if whole is None:
        return None
    share = whole.bad / whole.n
    excess = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9)
    chosen = counts.where(F.col("term").isNotNull() & (F.col("n") >= MIN_DOCS)).withColumn("excess", excess).where(F.col("excess") >= MIN_EXCESS)
    chosen = chosen.orderBy(F.desc("excess"), "term").limit(TERMS).toPandas()
    terms = pa.array(chosen["term"], pa.string())
    idf = np.log((1 + whole.n) / chosen["n"].to_numpy(float)) if len(terms) else np.zeros(0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, term, n, sizes, _ = _text_terms(part.column("text"), terms)
                starts = pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(v)) for v in (term, n)]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("toxic"), pa.array(sizes), *lists], names=["id", "toxic", "size", "term", "n"])

    rows = drawn.mapInArrow(weigh, "id long, toxic int, size long, term array<long>, n array<long>")
    # Ids may repeat among the documents, so the rows are limited once more.
    rows = rows.orderBy(F.xxhash64("id"), "id", "size", "term", "n").limit(examples).toPandas()
    # Examples with the same terms share blocks, which makes the bounds tight.
    rows = rows.iloc[sorted(range(len(rows)), key=lambda i: (list(rows["term"][i]), rows["id"][i]))]
    model = ToxicityModel(terms, idf, None, rows["id"].to_numpy(), rows["toxic"].to_numpy(float), np.zeros(1), np.array([share]))
    text = np.repeat(np.arange(len(rows)), rows["term"].map(len))
    flat = [np.concatenate([np.zeros(0, np.int64), *rows[c]]).astype(np.int64) for c in ("term", "n")]
    text, term, weight = model.vectors(text, *flat, rows["size"].to_numpy())
    index = ExampleIndex(text, term, weight, len(rows), len(terms) + 1)
    model = ToxicityModel(terms, idf, index, model.ids, model.toxic, model.votes, model.scores)
    if len(rows) < 2:
        return model
    starts = np.searchsorted(text, np.arange(len(rows) + 1))
    votes = np.array([model.vote(term[a:b], weight[a:b], i)[0] for i, (a, b) in enumerate(zip(starts[:-1], starts[1:]))])
    return ToxicityModel(terms, idf, index, model.ids, model.toxic, *_rising(votes, model.toxic))


def score_toxicity(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", examples: int = EXAMPLES) -> DataFrame:
    """Id, score (0 to 1) and evidence, the most similar labelled examples, of each document.

    Only the text counts. Null and empty texts are scored as texts without any term; repeated rows are
    judged alike. Other columns are ignored. Without labelled documents all scores are 0.
    """
    model = fit_toxicity(docs, labels, id_column=id_column, text_column=text_column, examples=examples)
    kind = pa.list_(pa.struct([("id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score, evidence = model.score(part.column("text")) if model else (np.zeros(part.num_rows), [[]] * part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(score), pa.array(evidence, kind)], names=["id", "score", "evidence"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = source.mapInArrow(judge, "id long, score double, evidence array<struct<id:long,similarity:double,toxic:int>>")
    return found.withColumnRenamed("id", id_column)
