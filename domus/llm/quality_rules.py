"""Quality rules on whole documents, and isolation forests over their statistics.

The rules count what marks machine-made or broken text: few words, symbols, repeated lines and
repeated passages. Two of them reject a document outright. For the rest, isolation forests grown on
labelled documents measure how few random splits set a document's statistics apart from the others',
and all labelled documents together decide from which score on a document is rejected. One forest looks
at marks and capitals, the other at repetition: in a single one, splits on the one hide the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from domus.llm.words import Words, slices, split_words

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30

# Scores of the forests, with the columns of ``_features`` that each looks at.
FORESTS = {"anomaly": slice(0, 4), "repetition": slice(4, 6)}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_doubled", "n_upper", "n_marks", "n_lines"]
_SCHEMA = ", ".join(f"{c} long" for c in STATISTICS + EXTRA)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[starts])


def _repeated_words(words: Words, owner: np.ndarray, window: int) -> np.ndarray:
    """Whether each word lies in a window of ``window`` words (a power of two) found twice in its text.

    Windows get exact ranks by doubling: a window of 2n words is a pair of windows of n words.
    """
    n, length, rank = len(words.codes), 1, words.codes
    while length < window:
        if n < 2 * length:
            return np.zeros(n, bool)
        rank = np.unique(rank[: len(rank) - length] * (n + len(words.distinct)) + rank[length:], return_inverse=True)[1]
        length *= 2
    at = np.flatnonzero(owner[: len(rank)] == owner[window - 1 :])
    _, place, count = np.unique(owner[at] * (n + 1) + rank[at], return_inverse=True, return_counts=True)
    marks = np.zeros(n + 1, np.int64)
    repeated = at[count[place] > 1]
    marks[repeated] += 1
    marks[repeated + window] -= 1
    return np.cumsum(marks[:-1]) > 0


def text_statistics(texts: pa.Array) -> np.ndarray:
    """The statistics of each text, one column for each name in ``STATISTICS`` and ``EXTRA``."""
    words = split_words(texts)
    counts = np.diff(words.starts)
    owner = np.repeat(np.arange(len(counts)), counts)

    def of_words(measure: pa.Array) -> np.ndarray:
        return _sums(measure.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes], words.starts)

    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lists.flatten())), 0)
    line_owner = pc.list_parent_indices(lists).filter(filled).to_numpy().astype(np.int64)
    lines = lists.flatten().filter(filled).dictionary_encode().indices.to_numpy().astype(np.int64)
    n_lines = np.bincount(line_owner, minlength=len(counts))
    fresh = np.unique(line_owner * (len(lines) + 1) + lines) // (len(lines) + 1)
    doubled = np.zeros(len(words.codes), bool)
    doubled[1:] = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    return np.column_stack(
        [
            counts,
            of_words(pc.utf8_length(words.distinct)),
            of_words(pc.count_substring_regex(words.distinct, r"[#*$%&|<>]")),
            n_lines - np.bincount(fresh, minlength=len(counts)),
            _sums(_repeated_words(words, owner, WINDOW_WORDS), words.starts),
            _sums(doubled, words.starts),
            of_words(pc.count_substring_regex(words.distinct, r"\p{Lu}")),
            of_words(pc.count_substring_regex(words.distinct, r"[!?]")),
            n_lines,
        ]
    ).astype(np.int64)


def base_failures(statistics: np.ndarray) -> np.ndarray:
    """Which documents the two fixed rules reject: too few words, or too many in repeated windows."""
    n_words, n_repeat_words = statistics[:, 0], statistics[:, 4]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def _features(statistics: np.ndarray) -> np.ndarray:
    """Shares of symbols, doubled words, capitals, exclamation or question marks, repeated lines and repeated words, in whole tenths.

    The tenths keep the small differences among ordinary documents from being split upon, and the
    added constants keep single marks in a short text from counting as a large share.
    """
    words, chars, symbols, dup_lines, repeated, doubled, upper, marks, lines = statistics.T.astype(float)
    shares = [symbols / (words + 20), doubled / (words + 20), upper / (chars + 100), marks / (words + 20), dup_lines / (lines + 5), repeated / (words + 20)]
    return np.floor(np.column_stack(shares) * 10) / 10


@dataclass(frozen=True)
class IsolationForest:
    """Random trees over feature rows; node ``i`` of a tree has children ``2i + 1`` and ``2i + 2``.

    ``feature`` is -1 at a leaf, whose ``value`` is the path length that it stands for.
    """

    feature: np.ndarray
    value: np.ndarray
    usual: float

    @staticmethod
    def _usual_path(n: int) -> float:
        """Mean path length of a failed search in a binary tree of ``n`` keys."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n

    @classmethod
    def grow(cls, rows: np.ndarray, *, trees: int = 200, sample: int = 256, seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        height = int(np.ceil(np.log2(max(sample, 2))))
        feature = np.full((trees, 2 ** (height + 1) - 1), -1)
        value = np.zeros(feature.shape)
        for t in range(trees):
            open_nodes = [(0, 0, rows[random.choice(len(rows), sample, replace=False)])]
            while open_nodes:
                node, depth, own = open_nodes.pop()
                low, high = own.min(axis=0), own.max(axis=0)
                varied = np.flatnonzero(high > low)
                if depth == height or not len(varied):
                    value[t, node] = depth + cls._usual_path(len(own))
                    continue
                f = random.choice(varied)
                feature[t, node], value[t, node] = f, random.uniform(low[f], high[f])
                left = own[:, f] < value[t, node]
                open_nodes += [(2 * node + 1, depth + 1, own[left]), (2 * node + 2, depth + 1, own[~left])] if left.any() else []
                if not left.any():
                    feature[t, node], value[t, node] = -1, depth + cls._usual_path(len(own))
        return cls(feature, value, cls._usual_path(sample) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1: the shorter its paths, the higher."""
        paths, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(live := np.flatnonzero(feature[node] >= 0)):
                at = node[live]
                node[live] = 2 * at + 1 + (rows[every[live], feature[at]] >= value[at])
            paths += value[node]
        return 2.0 ** (-paths / len(self.feature) / self.usual)


@dataclass(frozen=True)
class QualityModel:
    """Forests by the name of their score, with the scores from which on documents are rejected; without forests, none are."""

    forests: dict[str, IsolationForest]
    cuts: dict[str, float]

    @classmethod
    def grow(cls, statistics: np.ndarray) -> QualityModel:
        rows = _features(statistics)
        return cls({name: IsolationForest.grow(rows[:, columns]) for name, columns in FORESTS.items()}, {})

    def scores(self, statistics: np.ndarray) -> dict[str, np.ndarray]:
        rows = _features(statistics)
        return {name: self.forests[name].score(rows[:, columns]) if self.forests else np.zeros(len(rows)) for name, columns in FORESTS.items()}

    def accepts(self, statistics: np.ndarray) -> np.ndarray:
        """Which documents neither the fixed rules nor a forest reject."""
        kept = ~base_failures(statistics)
        for name, score in self.scores(statistics).items():
            kept &= score < self.cuts.get(name, np.inf)
        return kept


def rule_statistics(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, ``STATISTICS`` and ``EXTRA``. A null text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = text_statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, found.T)], names=["id", *STATISTICS, *EXTRA])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(measure, f"id long, {_SCHEMA}").withColumnRenamed("id", id_column)


def _scored(statistics: DataFrame, model: QualityModel, id_column: str) -> DataFrame:
    """Statistics with base_failed, kept and the forests' scores."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.column_stack([batch.column(c).to_numpy() for c in STATISTICS + EXTRA])
            added = {"base_failed": base_failures(found), "kept": model.accepts(found), **model.scores(found)}
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added.values())], names=[*batch.schema.names, *added])

    columns = statistics.select(id_column, *STATISTICS, *EXTRA)
    return columns.mapInArrow(judge, f"`{id_column}` long, {_SCHEMA}, base_failed boolean, kept boolean, " + ", ".join(f"{name} double" for name in FORESTS))


def fit_quality_model(statistics: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", fit_rows: int = 20_000, good_rejected: float = 0.001) -> QualityModel:
    """Grow the forests on labelled documents, and set their cuts from all documents labelled good.

    ``labels`` has the id column and quality (1 good, 0 bad); other values, null ids and labels
    without a document are ignored. The forests grow on at most ``fit_rows`` labelled documents that
    the fixed rules accept, taken by a hash of their id. Each cut is the lowest score, to a thousandth,
    at which the forest rejects no more than its part of ``good_rejected``, a share of all such documents
    labelled good. Without labelled documents there are no forests and no cuts.
    """
    labelled = statistics.join(labels.where("quality in (0, 1)").select(id_column, F.col("quality").cast("int").alias("good")), id_column)
    labelled = labelled.where((F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= MAX_REPEATED_PERCENT * F.col("n_words")))
    # Each task sends its first rows to the driver; the share keeps them to fit_rows in all.
    share = fit_rows / max(labelled.count(), 1)
    drawn = labelled.where(F.xxhash64(id_column) / 2.0**64 + 0.5 <= share)
    sample = drawn.orderBy(F.xxhash64(id_column), *STATISTICS).limit(fit_rows).select(*STATISTICS, *EXTRA).toPandas()
    if sample.empty:
        return QualityModel({}, {})
    model = QualityModel.grow(sample.to_numpy())
    scores = F.explode(F.array(*[F.struct(F.lit(name).alias("forest"), F.floor(F.col(name) * 1000).alias("bin")) for name in FORESTS]))
    counts = _scored(labelled.where("good = 1"), model, id_column).select(scores.alias("s")).groupBy("s.forest", "s.bin").count().orderBy(F.desc("bin")).collect()
    for name in FORESTS:
        bins = [r for r in counts if r.forest == name]
        allowed, cut = good_rejected / len(FORESTS) * sum(r["count"] for r in bins), 1001
        for r in bins:
            allowed -= r["count"]
            if allowed < 0:
                cut = r.bin + 1
                break
        model.cuts[name] = cut / 1000
    return model


def judge_quality(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The statistics, base_failed, verdict (kept) and forest scores of each document.

    A null or blank text has no words and fails. Repeated rows are judged alike, each on its own
    text, whatever their ids; other columns are ignored. An empty table gives an empty result.
    """
    statistics = rule_statistics(docs, id_column=id_column, text_column=text_column).checkpoint()
    model = fit_quality_model(statistics, labels, id_column=id_column)
    judged = _scored(statistics, model, id_column)
    return judged.select(id_column, *STATISTICS, "base_failed", "kept", *FORESTS, *EXTRA)


def keep_good(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules and the forests keep, with all their columns.

    The verdict is a function of a row's text, so it is taken in the pass that reads the rows, without
    a shuffle of the texts.
    """
    statistics = rule_statistics(docs, id_column=id_column, text_column=text_column).checkpoint()
    model = fit_quality_model(statistics, labels, id_column=id_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                found = text_statistics(part.column(text_column))
                yield part.filter(pa.array(model.accepts(found)))

    return docs.mapInArrow(keep, docs.schema)
