"""Token counts against the word-piece model of the tokenizers library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer, models

from domus.llm.token_counts import PieceCounter, count_tokens


def _library(first, further):
    names = ["[UNK]", *first, *("##" + p for p in further)]
    return Tokenizer(models.WordPiece({n: i for i, n in enumerate(names)}, unk_token="[UNK]", max_input_chars_per_word=10**6))


def test_counts_equal_the_library():
    rnd = random.Random(8)
    for _ in range(60):
        first, further = ({"".join(rnd.choices("abc", k=rnd.randrange(1, 6))) for _ in range(rnd.randrange(1, 25))} for _ in "xy")
        counter, library = PieceCounter(first, further), _library(first, further)
        for _ in range(200):
            word = "".join(rnd.choices("aaabbcd" if rnd.random() < 0.1 else "abc", k=rnd.randrange(1, 15)))
            assert counter.count(word) == len(library.encode(word).ids), (first, further, word)


def test_documents(spark):
    counter = PieceCounter(["a", "ab"], ["b", "c"])
    rows = [(1, "abc a\tabcb\n zz", 0), (1, "abc a\tabcb\n zz", 0), (None, None, 0), (3, " ", 0), (4, "abcb " * 100_000, 0)]
    got = sorted(map(tuple, count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_words int"), counter).collect()), key=str)
    assert got == sorted([(1, 4, 7), (1, 4, 7), (None, 0, 0), (3, 0, 0), (4, 100_000, 300_000)], key=str)
