"""Files of token sequences against the tokenizer's own ids."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from curbside.llm.token_files import Encoder, SequenceFile, document_sequences, read_documents, write_sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "Plain words, and more.", "it's   three \n\n spaces\t", "  no  break  ", "#2#2",
       "naïve ÀÉ… 日本語 x\x1c y\x1f\x1f z", "a <|endoftext|> b<|endoftext|>", "don't!'s 's", "x" * 5000 + " y" * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def with_end(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_remembered_words_leave_the_ids_alone(tokenizer):
    """Texts made up of white space, letters, digits and punctuation in any order."""
    encoder, chance = Encoder(tokenizer.to_str()), random.Random(5)
    parts = ["a", "Zé", "7", "'s", "'", "...", "%", " ", "  ", "\n", "\t", "\x1c", " ", "　", "\x85", "²", "ª", "é", "́"]
    for text in ["".join(chance.choices(parts, k=chance.randrange(1, 14))) for _ in range(20_000)] + ODD[1:]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_give_back_every_document(spark, tokenizer, documents, tmp_path):
    rows = [*enumerate(ODD), (3, "again"), (3, "again"), (None, "no id"), *((i, f"row {i} " * i) for i in range(50, 90))]
    index = write_sequences(documents(rows), str(tmp_path / "some folder"), FILE, length=64)
    found = sorted(map(tuple, read_documents(index).collect()), key=lambda r: r[1])
    ids = [with_end(tokenizer, text) for _, text in rows]
    assert sorted(((r[0], r[2], r[3]) for r in found), key=repr) == sorted(
        ((i, len(x), zlib.crc32(x)) for (i, _), x in zip(rows, ids)), key=repr)
    assert [r[0] for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    ends = np.cumsum([r[2] for r in found])
    assert [r[1] for r in found] == [0, *ends[:-1]]


def test_any_sequence_is_at_hand(documents, tokenizer, tmp_path):
    index = write_sequences(documents([(i, "some words " * i) for i in range(300)]).coalesce(1), str(tmp_path / "out"),
                            FILE, length=16)
    row = index.orderBy("part").first()
    ids = [row.id for row in index.where(index.part == row.part).orderBy("place").collect()]
    stream = np.concatenate([with_end(tokenizer, "some words " * i) for i in ids])
    with SequenceFile(row.file) as file:
        for number in (len(stream) // 16, 0, len(stream) // 32):
            sequence, mask = file.sequence(number)
            assert not sequence.flags.owndata and len(sequence) == 16
            assert sequence[mask].tolist() == stream[number * 16:number * 16 + 16].tolist()


def test_query(spark, documents, tokenizer, tmp_path):
    documents([(2, "two"), (1, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_sequences(spark, str(tmp_path)).orderBy("doc_id").collect()
    two = with_end(tokenizer, "two")
    end = zlib.crc32(np.array([2], "<u4"))
    assert [r.asDict() for r in rows] == [{"doc_id": 1, "start": 0, "n_tokens": 1, "ids_crc32": end},
                                          {"doc_id": 2, "start": 1, "n_tokens": len(two), "ids_crc32": zlib.crc32(two)}]


def test_empty_table(documents, tmp_path):
    assert read_documents(write_sequences(documents([]), str(tmp_path / "out"), FILE)).count() == 0
