"""Personal data in whole texts: fixed patterns, and a character tagger for what they miss.

Five kinds are found: e-mail addresses, IP addresses, card numbers, phone numbers and secrets, such as
access tokens. Patterns find the usual forms of the first four. A bidirectional LSTM with CRF
transitions, trained on invented labelled text, adds secrets and other forms, such as phone numbers
without a country code. It reads overlapping windows; each
character takes its tag from the window in which it is most central, and spans are put together from
these tags over the whole text, wherever windows begin and end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from domus.llm.sequence_tagger import Tagger
from domus.llm.words import slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
CELL, MARGIN = 32, 16
BATCH = 1024

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
# Within a run of digits only its start can begin a match, so later starts are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_SECRET_SIGNS = re.compile(r"[A-Za-z0-9_+/=-]*")
_SECRET = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/=-]{16,}")


def _luhn(digits: str) -> bool:
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(twice[int(c)] if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a found text can be of its kind, by its numbers, or a secret by its length and signs."""
    if kind == "secret":
        return bool(_SECRET.fullmatch(text))
    numbers = _DIGITS.findall(text)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(len(n.lstrip("0")) < 4 and int(n.lstrip("0") or 0) <= 255 for n in numbers)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15 if kind == "phone" else "@" in text


def _local_start(text: str, first: int, at: int) -> int:
    """Where the local part before the at sign at ``at`` begins, not looking before ``first``."""
    return at - _LOCAL.match(text[first:at][::-1]).end()


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, an at sign and a domain with a dot."""
    done, at = 0, text.find("@")
    while at >= 0:
        reach, start = 64, _local_start(text, max(done, at - 64), at)
        while done < start == at - reach:
            reach *= 4
            start = _local_start(text, max(done, at - reach), at)
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, (done := domain.end())
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (index in ``KINDS``) and end of what the patterns find, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(KINDS[kind], m[0])]
    return sorted(found)


_MARKS = "\n+-().@/:\"=_%,'#[]"


@cache
def _codes() -> np.ndarray:
    """The tagger's code for each character below 65536: kinds of letters, digits and single marks."""
    table = np.full(65536, 1, np.uint8)
    for code in range(65536):
        c = chr(code)
        table[code] = 2 if c in "0123456789" else 3 if c in "abcdef" else 4 if c.islower() else 5 if c.isalpha() else 6 if c.isspace() else 1
    for i, c in enumerate(_MARKS):
        table[ord(c)] = 7 + i
    return table


def _encode(text: str) -> np.ndarray:
    return _codes()[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 65535)]


def _invented(random: np.random.Generator) -> tuple[str, int]:
    """An invented text and its kind from 1 on, or 0 for text that only looks like personal data.

    Of a text in quotation marks, only what stands between them is of the kind.
    """

    def digits(n: int) -> str:
        return "".join(map(str, random.integers(0, 10, n)))

    def word(letters: str = "abcdefghijklmnoprstuvwz") -> str:
        return "".join(random.choice(list(letters), random.integers(2, 10)))

    makers = [
        (1, lambda: f"{word()}{random.choice(['', '.', '_'])}{digits(random.integers(0, 3))}@{word()}.{random.choice(['com', 'org', 'example.net'])}"),
        (2, lambda: ".".join(map(str, random.integers(0, 256, 4)))),
        (3, lambda: random.choice(["", " ", "-", ".", "  "]).join(digits(4) for _ in range(4))),
        (3, lambda: digits(16)),
        (4, lambda: f"+{digits(random.integers(1, 3))} ({digits(3)}) {digits(3)}-{digits(4)}"),
        (4, lambda: f"({digits(3)}) {digits(3)}{random.choice(['-', ' '])}{digits(4)}"),
        (4, lambda: f"0{digits(random.integers(2, 5))}{random.choice([' ', '/', '-'])}{digits(3)}{random.choice(['', ' ', '-'])}{digits(4)}"),
        (5, lambda: f'{word()} = "{"".join(random.choice(list("0123456789abcdef"), random.integers(20, 65)))}"'),
        (5, lambda: f'{word()}: "{"".join(random.choice(list("0123456789abcdef"), random.integers(20, 65)))}"'),
        (0, lambda: f'{word()} = "{word()}{digits(random.integers(0, 5))}"'),
        (0, lambda: f"{digits(4)}-{digits(2)}-{digits(2)}"),
        (0, lambda: f"{digits(random.integers(1, 4))}.{digits(random.integers(1, 3))}"),
        (0, lambda: digits(random.integers(1, 9))),
        (0, lambda: f"{digits(2)}:{digits(2)}:{digits(2)}"),
        (0, lambda: f"{word()}{digits(random.integers(1, 12))}{word()}"),
    ]
    kind, make = makers[random.integers(len(makers))]
    return str(make()), kind


@cache
def trained_tagger(steps: int = 260, batch: int = 48) -> Tagger:
    """The tagger, trained on windows of invented text with labelled spans.

    Tag 0 is text outside; each kind has one tag for its first character and one for the others.
    """
    random = np.random.default_rng(11)
    width = CELL + 2 * MARGIN
    words = ["".join(random.choice(list("aeinrstdlouhmgéüñ"), random.integers(1, 11))) for _ in range(500)]
    parts, own = [], []
    for _ in range(12_000):
        if random.random() < 0.25:
            part, kind = _invented(random)
            before, after = (part.index('"') + 1, 1) if kind == 5 else (0, 0)
            inner = len(part) - before - after
            own += [0] * before + ([2 * kind - 1] + [2 * kind] * (inner - 1) if kind else [0] * inner) + [0] * after
        else:
            part = words[random.integers(len(words))]
            part = part.capitalize() if random.random() < 0.1 else part
            own += [0] * len(part)
        between = (" ", " ", " ", " ", ", ", ". ", "\n", ".\n", " | ")[random.integers(9)]
        parts += [part, between]
        own += [0] * len(between)
    codes, tags = _encode("".join(parts)), np.array(own)
    starts = random.integers(0, len(codes) - width, (steps, batch, 1)) + np.arange(width)
    data = [(codes[at], tags[at]) for at in starts]
    tagger = Tagger(7 + len(_MARKS), 1 + 2 * len(KINDS))
    tagger.fit(data)
    return tagger


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list, list]]:
    """For each text the spans of the patterns, and all spans with those that the tagger adds.

    The tagger reads every stretch of text near a digit or an at sign that no pattern has taken, as
    every span holds one. A span that it finds is added if its text fits its kind and it doesn't overlap
    a span of the patterns. A secret is taken whole: its span grows to all signs that a secret can have.
    """
    base, windows, places = [pattern_spans(t) for t in texts], [], []
    encoded: dict[int, np.ndarray] = {}
    for i, text in enumerate(texts):
        if not re.search("[0-9@]", text):
            continue
        codes = _encode(text)
        open_marks = (codes == 2) | (codes == 7 + _MARKS.index("@"))
        for start, _, end in base[i]:
            open_marks[start:end] = False
        cells = np.unique(np.flatnonzero(open_marks) // CELL)
        if len(cells):
            encoded[i] = np.concatenate((np.zeros(MARGIN, np.uint8), codes, np.zeros(CELL + MARGIN, np.uint8)))
            cells = np.unique(np.concatenate((cells - 1, cells, cells + 1)))
            cells = cells[(cells >= 0) & (cells * CELL < len(codes))]
            windows.append(encoded[i][(cells * CELL)[:, None] + np.arange(CELL + 2 * MARGIN)])
            places.append((i, cells))
    found = [(b, b) for b in base]
    if not windows:
        return found
    stacked = np.concatenate(windows)
    middle = np.concatenate([tagger.tag(stacked[k : k + BATCH])[:, MARGIN : MARGIN + CELL] for k in range(0, len(stacked), BATCH)])
    first = 0
    for i, cells in places:
        own, first = middle[first : first + len(cells)], first + len(cells)
        at = (cells[:, None] * CELL + np.arange(CELL)).reshape(-1)
        tags = own.reshape(-1).astype(np.int64)
        kinds = (tags + 1) // 2
        begins = (kinds > 0) & ((tags % 2 == 1) | np.append(True, (kinds[1:] != kinds[:-1]) | (at[1:] != at[:-1] + 1)))
        ends = np.append(np.flatnonzero(begins | (kinds == 0) | np.append(True, at[1:] != at[:-1] + 1)), len(at))
        more, done = [], 0
        for b in np.flatnonzero(begins):
            start, end = int(at[b]), int(at[ends[np.searchsorted(ends, b, side="right")] - 1]) + 1
            kind = int(kinds[b]) - 1
            if start < done:
                continue
            if KINDS[kind] == "secret":
                start -= _SECRET_SIGNS.match(texts[i][done:start][::-1]).end()
                end = done = _SECRET_SIGNS.match(texts[i], start).end()
            if valid(KINDS[kind], texts[i][start:end]) and not any(start < e and s < end for s, _, e in base[i]):
                more.append((start, kind, end))
                done = end
        found[i] = (base[i], sorted(base[i] + more))
    return found


def find_personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and spans of each document: ``patterns``, and ``spans`` with those that the tagger adds.

    Both are arrays of (kind, start, end) by start and then kind, in code points, the end exclusive.
    Null and empty texts have none. Rows are searched one by one, whatever their ids; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained_tagger())
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = find_spans([t or "" for t in part.column("text").to_pylist()], shared.value)
                named = [[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in both] for both in zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(x, span) for x in named)], names=["id", "patterns", "spans"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    return source.mapInArrow(search, f"id long, patterns {kind}, spans {kind}").withColumnRenamed("id", id_column)
