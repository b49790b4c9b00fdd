"""Encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st

from domus.llm.pieces import PieceCodec, encode_documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no model file")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec.load(MODEL)


def _same(codec, library, text):
    ids = codec.encode_all([text])
    assert ids[0].as_py() == library.encode(text), repr(text)
    assert codec.decode_all(ids)[0].as_py() == library.decode(ids[0].as_py()) == codec.decode(ids[0].as_py()), repr(text)


def test_odd_texts(codec, library):
    for text in ["", " ", "   a  b ", "a\0b\r\n\tc", "<s>x</s><unk><0x0A>", "▁a ▁", "é ﻿​", "\U0001f600Ａ", "a" * 3001, " " * 77, "=" * 200 + "-" * 131, "ab" * 999, "0" * 500]:
        _same(codec, library, text)


def test_random_joins_of_pieces(codec, library):
    rnd = random.Random(3)
    texts = [p for p, k in zip(codec.pieces, codec.kinds) if k == "t"]
    for _ in range(6000):
        _same(codec, library, "".join(rnd.choices(texts, k=rnd.randrange(1, 9))).replace("▁", rnd.choice((" ", ""))))


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60) | st.text("aeinrst ,.\n", max_size=200))
def test_any_text(text):
    codec, library = _both()
    _same(codec, library, text)


_made = []


def _both():
    if not _made:
        _made.extend((PieceCodec.load(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)))
    return _made


def test_decoding_of_any_ids(codec, library):
    rnd = random.Random(4)
    for _ in range(2000):
        ids = [rnd.choice((rnd.randrange(3, 259), rnd.randrange(259, 32000))) for _ in range(rnd.randrange(6))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_documents(spark, codec, library):
    rows = [(1, None, "x"), (1, "", "x"), (None, "Hello  world", None), (3, "a b " * 30000, "x"), (3, "a b " * 30000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(((r.doc_id, r.ids, r.decoded) for r in encode_documents(docs, codec).collect()), key=str)
    assert got == sorted(((i, library.encode(t or ""), t or "") for i, t, _ in rows), key=str)
    assert encode_documents(docs.limit(0), codec).count() == 0
