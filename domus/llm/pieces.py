"""SentencePiece BPE encoding and decoding of whole texts, linear in their length.

Of all tokens that end at a position of a text, exactly one is the last token of the encoding of the
text up to there. A table of these tokens is filled from left to right: an automaton names the tokens
that end at each position, and the one is kept that can stand behind the last token of the text
before it. Two tokens can stand side by side when merging their characters by priority never merges
across their border. The encoding of the whole text is then read off the table from the end.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from domus.llm.words import Memory, slices

SPACE = "▁"
CACHED_LENGTH = 40
_FAR = float("inf")
_RUNS = re.compile(" *[^ ]+| +")


class PieceCodec:
    """Encoder and decoder for one BPE vocabulary with byte fallback.

    ``pieces`` are the pieces in order of their ids, ``scores`` their merge scores (the highest merges
    first), and ``kinds`` say for each piece whether it is text ("t"), a byte ("b"), control ("c"),
    unknown ("u") or unused ("-"). Text is taken as it is, after a space that is put before it.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], kinds: str):
        self.pieces, self.scores, self.kinds = list(pieces), list(scores), kinds
        self.ids = {p.replace(SPACE, " "): i for i, (p, k) in enumerate(zip(pieces, kinds)) if k == "t"}
        self.lengths = [len(p) for p in pieces]
        missing = {c for p in self.ids for c in p} - self.ids.keys()
        if kinds.count("b") != 256 or missing or any(re.search("[^ ] ", p) for p in self.ids):
            raise ValueError("the vocabulary needs all bytes, a piece for each character of its pieces, and spaces only at their start")
        self.bytes = [i for i, k in enumerate(kinds) if k == "b"]

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        """Read the vocabulary of a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        tests = (("b", model.is_byte), ("c", model.is_control), ("u", model.is_unknown), ("-", model.is_unused))
        every = range(model.get_piece_size())
        kinds = "".join(next((k for k, test in tests if test(i)), "t") for i in every)
        return cls([model.id_to_piece(i) for i in every], [model.get_score(i) for i in every], kinds)

    def __reduce__(self):
        return PieceCodec, (self.pieces, self.scores, self.kinds)

    def _priority(self, piece: str) -> float:
        """The lower, the earlier the piece is merged; infinite if it isn't one."""
        return -self.scores[self.ids[piece]] if piece in self.ids else _FAR

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging joins last into ``piece``; None if it never comes about."""
        parts = list(piece)
        while len(parts) > 2:
            best, at = min((self._priority(a + b), i) for i, (a, b) in enumerate(pairwise(parts)))
            if best == _FAR:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1])

    @cached_property
    def _edges(self) -> tuple[dict, dict]:
        """For each piece that merging can make, how its last and its first part grow to the whole.

        Each is a tuple of (part, priority of the merge that makes the next larger part).
        """
        ends: dict[str, tuple] = {}
        starts: dict[str, tuple] = {}
        for piece in sorted(self.ids, key=len):
            if len(piece) == 1:
                ends[piece] = starts[piece] = ((piece, _FAR),)
            elif (parts := self._last_merge(piece)) and parts[1] in ends and parts[0] in starts:
                grown, cost = ((piece, _FAR),), self._priority(piece)
                ends[piece] = (*ends[parts[1]][:-1], (parts[1], cost), *grown)
                starts[piece] = (*starts[parts[0]][:-1], (parts[0], cost), *grown)
        return ends, starts

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece in self._edges[0]:
            found.add_word(piece, self.ids[piece])
        found.make_automaton()
        return found

    @cached_property
    def _plain_bytes(self) -> pa.Array:
        """What each id stands for in UTF-8."""
        plain = {"b": lambda p: bytes([int(p[3:5], 16)]), "c": lambda p: b"", "u": lambda p: " ⁇ ".encode()}
        return pa.array([plain.get(k, lambda p: p.replace(SPACE, " ").encode())(p) for p, k in zip(self.pieces, self.kinds)], pa.binary())

    @cached_property
    def _compatible(self) -> Memory:
        """By the left and then the right of two tokens, whether merging leaves their border alone.

        Of merges with equal priority the leftmost is first. The start of a text and characters without
        a piece, -1 here, can stand before anything.
        """
        ends, starts = self._edges
        named = {i: p for p, i in self.ids.items()}

        def compatible(before: int, token: int) -> bool:
            if before < 0:
                return True
            left, right = ends[named[before]], starts[named[token]]
            i = j = 0
            while True:
                (a, grow_a), (b, grow_b) = left[i], right[j]
                across = self._priority(a + b)
                if across < grow_a and across <= grow_b:
                    return False
                if grow_a == grow_b == _FAR:
                    return True
                if grow_a <= grow_b:
                    i += 1
                else:
                    j += 1

        return Memory(lambda before: Memory(partial(compatible, before)))

    def _encode_run(self, run: str) -> bytes:
        """Ids of a run, as 32-bit numbers."""
        last = [-1] * (len(run) + 1)
        compatible, lengths = self._compatible, self.lengths
        for end, token in self._automaton.iter(run):
            if last[end + 1] < 0 and compatible[last[end + 1 - lengths[token]]][token]:
                last[end + 1] = token
        out, at = array("i"), len(run)
        while at:
            token = last[at]
            if token < 0:
                out.extend(self.bytes[b] for b in reversed(run[at - 1].encode()))
                at -= 1
            else:
                out.append(token)
                at -= lengths[token]
        out.reverse()
        return out.tobytes()

    @cached_property
    def _run_ids(self) -> Memory:
        return Memory(self._encode_run)

    def encode_all(self, texts: Sequence[str]) -> pa.ListArray:
        """Ids of each text.

        No piece has a space behind another character, so a text falls into runs of spaces with the
        characters behind them, which are encoded one by one.
        """
        known, ends, found = self._run_ids, [0], []
        for text in texts:
            runs = _RUNS.findall(" " + text.replace(SPACE, " ")) if text else []
            own = b"".join([known[r] if len(r) <= CACHED_LENGTH else self._encode_run(r) for r in runs])
            found.append(own)
            ends.append(ends[-1] + len(own) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return self.encode_all([text])[0].as_py()

    def decode(self, ids: Sequence[int]) -> str:
        """Text of the ids, without the space that encoding puts before it."""
        first = next((i for i in ids if self.kinds[i] != "c"), None)
        cut = first is not None and self.kinds[first] == "t" and self.pieces[first].startswith(SPACE)
        out, rest = "", b"".join(self._plain_bytes.take(pa.array(ids, pa.int32())).to_pylist())[int(cut) :]
        while rest:
            try:
                return out + rest.decode()
            except UnicodeDecodeError as e:
                out, rest = out + rest[: e.start].decode() + "\ufffd", rest[e.start + 1 :]
        return out

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Text of each list of ids that ``encode_all`` gave: whole characters after one space."""
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self._plain_bytes.take(ids.values)), b"")
        return pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)


def encode_documents(docs: DataFrame, codec: PieceCodec, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of each row, the ids of its whole text as an array, and the text that these decode to.

    Null texts count as empty and have no ids. Rows are encoded one by one, so repeated and null ids
    make no difference; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = shared.value.encode_all(pc.fill_null(part.column("text"), "").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), ids, shared.value.decode_all(ids)], names=["id", "ids", "decoded"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(encode, "id long, ids array<int>, decoded string").withColumnRenamed("id", id_column)
