"""Ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from curbside.llm.sentencepiece_codec import Codec, Tokenizer, read_pieces, with_ids

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec():
    return Codec(read_pieces(MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def ids(codec, text):
    return memoryview(next(codec.encode([text]))).cast("i").tolist()


def samples():
    pick = random.Random(2)
    texts = ["", " ", "  ", "a", "Hello  world\n é 漢字 \t x ", " " * 41, "a" * 777, "ab" * 500, "\x00\x7f", "🎈é"]
    texts += [" " * n + "the" for n in range(1, 40)]
    for letters in ("etaoin shrdlu", "abc ", "thein  g\n", "éüß the<0x0A>", "0123456789.,- ", " \n\t(){}=;//", "漢字かな 한글 ру́сский"):
        texts += ["".join(pick.choice(letters) for _ in range(pick.randrange(1, 300))) for _ in range(60)]
    with open(random.__file__, encoding="utf-8") as file:
        texts += [file.read()]
    return texts


def test_ids_equal_the_library(codec, library):
    for text in samples():
        assert ids(codec, text) == library.encode(text), repr(text[:80])


def test_every_text_comes_back(codec):
    for text in samples() + ["▁ literal ▁▁x", "﷐", "▁"]:
        assert codec.decode(ids(codec, text)) == text


def test_documents(spark, documents, library):
    rows = [(1, None), (2, ""), (3, "One text."), (3, "One text."), (None, "No id"), (5, "long " * 50_000 + "x" * 5000)]
    found = with_ids(documents(rows), MODEL).collect()
    assert {r.kept for r in found} == {"mine"} and all(r.round_trip for r in found)
    for r in found:
        assert r.ids == (None if r.text is None else library.encode(r.text))
        assert r.n_tokens == len(r.ids or [])
    back = with_ids(documents(rows), MODEL).select("text", Tokenizer(spark, MODEL).decode("ids").alias("back"))
    assert all(r.text == r.back for r in back.collect())
    assert with_ids(documents([]), MODEL).count() == 0
