"""Number of word-piece tokens of whole texts, in time linear in their length.

Greedy word pieces take the longest known piece at the start of what is left of a word. One automaton
finds how many there are without building them: a trie of the vocabulary whose every node has a
failure link to the node where matching goes on when no longer piece fits, and the number of pieces
that are complete by then.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from domus.llm.words import Memory, slices, split_words

_NONE = -1
_START, _INSIDE = 0, 1


class PieceCounter:
    """Counts the pieces of words, for the pieces that can start a word and those that go on."""

    def __init__(self, first: Iterable[str], further: Iterable[str]):
        self.first, self.further = sorted({p for p in first if p}), sorted({p for p in further if p})
        self.next: list[dict[str, int]] = [{}, {}]
        ends = set()
        for root, pieces in ((_START, self.first), (_INSIDE, self.further)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.next[node]:
                        self.next[node][c] = len(self.next)
                        self.next.append({})
                    node = self.next[node][c]
                ends.add(node)
        self.fail, self.popped = [_NONE] * len(self.next), [0] * len(self.next)
        level = [_START, _INSIDE]
        while level:
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if node in ends:
                        self.fail[node], self.popped[node] = _INSIDE, 1
                        continue
                    at, popped = self.fail[parent], self.popped[parent]
                    while at != _NONE and c not in self.next[at]:
                        at, popped = self.fail[at], popped + self.popped[at]
                    if at != _NONE:
                        self.fail[node], self.popped[node] = self.next[at][c], popped
            level = below
        self.known = Memory(self.count)

    def __reduce__(self):
        return PieceCounter, (self.first, self.further)

    def count(self, word: str) -> int:
        """Number of greedy pieces; a word that can't be taken apart whole is one unknown token."""
        at, found = _START, 0
        for c in word:
            while c not in self.next[at]:
                found += self.popped[at]
                at = self.fail[at]
                if at == _NONE:
                    return 1
            at = self.next[at][c]
        while at > _INSIDE:
            found += self.popped[at]
            at = self.fail[at]
        return 1 if at == _NONE else found


def count_tokens(docs: DataFrame, counter: PieceCounter, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, n_words and n_tokens of each document's whole text, whose words ASCII white space parts.

    Null and blank texts have none. Rows are counted one by one, whatever their ids; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.known
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                each = np.array([known[w] for w in words.distinct.to_pylist()], np.int64)
                sums = np.concatenate(([0], np.cumsum(each[words.codes])))[words.starts]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(words.starts)), pa.array(np.diff(sums).astype(np.int64))], names=["id", "n_words", "n_tokens"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(count, "id long, n_words long, n_tokens long").withColumnRenamed("id", id_column)
