"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search walks over the characters of a text.  For every position it keeps a
back pointer: the last piece of the best encoding up to there.  A piece has a
bounded length, so only the latest positions, one piece length back, can still
be extended.  As soon as the paths from all of them run through one boundary,
the pieces before it are final and are committed.

For a BPE model, the best encoding is the one that its merges lead to, and
exactly one piece per position belongs to it: the one that no earlier merge
would have joined with the piece before.  The ids therefore equal those of the
SentencePiece library.  Characters without a piece become bytes, as does a
literal ``▁``, which stands for a space in pieces; so decoding gives back every
text exactly.

No piece reaches from one word into the space before the next, so all paths
meet there, and the ids of frequent words are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Stands for a literal ``▁`` while spaces are written as ``▁``; no text can hold it.
LITERAL = "\ud800"
#: Words that a Python worker remembers before it forgets those not seen for as
#: long, about 250 bytes each, and the longest such word.
REMEMBERED, REMEMBERED_LENGTH = 150_000, 48
#: Characters of text that are cut into words at once.
GROUP_LENGTH = 1_000_000
NORMAL, BYTE = 1, 6


class Codec:
    """Encodes and decodes with the pieces of one model."""

    def __init__(self, pieces: list[tuple[str, float, int]]):
        self.ids = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.rank = {piece: -score for piece, score, kind in pieces if kind == NORMAL}
        self.codes = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.beginnings = {piece[:k] for piece in self.ids for k in range(len(piece) + 1)}
        self.bytes = {int(piece[3:5], 16): i for i, (piece, _, kind) in enumerate(pieces) if kind == BYTE}
        self.text = [bytes([int(piece[3:5], 16)]) if kind == BYTE
                     else piece.replace(SPACE, " ").encode() if kind == NORMAL else b""
                     for piece, _, kind in pieces]
        self.moves: dict[tuple[str, str], tuple[str, tuple[str, ...]]] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        self.joined: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def last_merge(self, piece: str) -> tuple[str, str]:
        """The two pieces that the model's merges join last to make ``piece``."""
        if piece not in self.halves:
            parts = list(piece)
            while len(parts) > 2:
                ranks = [self.rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
                k = ranks.index(min(ranks))
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            self.halves[piece] = (parts[0], parts[1])
        return self.halves[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins the neighbours: undo their merges from the
        latest on, and see if their facing ends could have merged before."""
        key = (left, right)
        if key not in self.joined:
            rank, until, tie = self.rank, float("inf"), False
            while True:
                merge = rank.get(left + right)
                if merge is not None and (merge < until or tie and merge == until):
                    self.joined[key] = False
                    break
                if len(left) == len(right) == 1:
                    self.joined[key] = True
                    break
                if len(right) == 1 or len(left) > 1 and rank[left] > rank[right]:
                    until, tie, left = rank[left], False, self.last_merge(left)[1]
                else:
                    until, tie, right = rank[right], True, self.last_merge(right)[0]
        return self.joined[key]

    def move(self, state: str, char: str) -> tuple[str, tuple[str, ...]]:
        """The longest end of a text that may begin a piece, one character on,
        and all pieces that end there, longest first."""
        after = state + char
        while after not in self.beginnings:
            after = after[1:]
        ends = [after[k:] for k in range(len(after)) if after[k:] in self.ids]
        if char not in self.ids:
            ends.append(char)
        self.moves[state, char] = after, tuple(ends)
        return self.moves[state, char]

    def search(self, text: str, back: list[str], states: list[str]) -> None:
        """Append back pointers for the characters of ``text``.  ``states`` has
        what ``move`` returned for each position."""
        moves, joined, state = self.moves, self.joined, states[-1]
        for char in text:
            state, ends = moves.get((state, char)) or self.move(state, char)
            for piece in ends:
                left = back[-len(piece)]
                if not left:
                    break
                apart = joined.get((left, piece))
                if apart or apart is None and self.stay_apart(left, piece):
                    break
            back.append(piece)
            states.append(state)

    def segment(self, word: str) -> list[str]:
        """The pieces of a string, committed while the search goes on."""
        committed, back, states = [], [""], [""]
        for start in range(0, len(word), 3 * self.longest):
            self.search(word[start:start + 3 * self.longest], back, states)
            meet = self.meeting_point(back)
            committed += self.path(back, meet)
            del back[:meet], states[:meet]
        return committed + self.path(back, len(back) - 1)

    def meeting_point(self, back: list[str]) -> int:
        """The last boundary on the paths from all positions that can be extended."""
        heads = set(range(max(0, len(back) - self.longest), len(back)))
        while len(heads) > 1:
            head = max(heads)
            heads.remove(head)
            heads.add(head - len(back[head]))
        return heads.pop()

    def path(self, back: list[str], end: int) -> list[str]:
        pieces = []
        while end:
            pieces.append(back[end])
            end -= len(back[end])
        return pieces[::-1]

    def packed(self, pieces: list[str]) -> bytes:
        """The ids of pieces as 32-bit integers; other characters as their bytes."""
        codes = self.codes
        return b"".join([codes.get(piece) or self.spelled(piece) for piece in pieces])

    def spelled(self, char: str) -> bytes:
        return array("i", [self.bytes[b] for b in char.replace(LITERAL, SPACE).encode()]).tobytes()

    def learn(self, words: set[str]) -> None:
        """Remember the ids of words.  In sorted order, a word goes on from the
        back pointers of the beginning that it shares with the one before."""
        for memory in (self.joined, self.moves):
            if len(memory) > 2 * REMEMBERED:
                memory.clear()
        before, back, states = "", [""], [""]
        for word in sorted(words):
            if len(word) > REMEMBERED_LENGTH:
                continue
            if word in self.older:
                self.known[word] = self.older[word]
                continue
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del back[same + 1:], states[same + 1:]
            self.search(word[same:], back, states)
            self.known[word] = self.packed(self.path(back, len(word)))
            before = word

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Packed ids of each text.  As the model asks for it, a space goes
        before a text.  Some texts at a time are cut into words."""
        for group in grouped(texts):
            split = [WORD.findall(SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)) if text else []
                     for text in group]
            words = set().union(*split)
            if len(self.known) > REMEMBERED:
                self.known, self.older = {}, self.known
            self.learn(words.difference(self.known))
            known = self.known
            for words in split:
                yield b"".join([known.get(word) or self.packed(self.segment(word)) for word in words])

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids))[1:].decode()


def grouped(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Runs of texts of about GROUP_LENGTH characters; a longer text is alone."""
    group, length = [], 0
    for text in texts:
        if group and length + len(text or "") > GROUP_LENGTH:
            yield group
            group, length = [], 0
        group.append(text)
        length += len(text or "")
    if group:
        yield group


def read_pieces(model_file: str) -> list[tuple[str, float, int]]:
    """The vocabulary of a BPE model that puts a space before each text and
    else keeps it as it is."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules, kind = model.normalizer_spec, model.trainer_spec
    if (kind.model_type != kind.BPE or not kind.byte_fallback or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
        raise ValueError(f"{model_file} is no BPE model of the kind that this codec knows")
    return [(piece.piece, piece.score, piece.type) for piece in model.pieces]


WORKER_CODECS: dict[str, Codec] = {}


class Tokenizer:
    """Column functions for one model.  The vocabulary, some hundred kilobytes,
    is read once on the driver and broadcast."""

    def __init__(self, spark: SparkSession, model_file: str):
        pieces = spark.sparkContext.broadcast(read_pieces(model_file))

        def codec() -> Codec:
            if model_file not in WORKER_CODECS:
                WORKER_CODECS[model_file] = Codec(pieces.value)
            return WORKER_CODECS[model_file]

        @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
        def encode(texts: pa.Array) -> pa.Array:
            listed = texts.to_pylist()
            found = list(codec().encode(listed))
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(found))])
            same = [codec().decode(memoryview(ids).cast("i")) == (text or "") for ids, text in zip(found, listed)]
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), values, mask=texts.is_null()), pa.array(same, pa.bool_())],
                ["ids", "round_trip"])

        @F.arrow_udf("long")
        def count(texts: pa.Array) -> pa.Array:
            return pa.array([len(ids) // 4 for ids in codec().encode(texts.to_pylist())], pa.int64())

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            values = ids.values.to_numpy()
            bounds = ids.offsets.to_numpy()
            return pa.array([codec().decode(values[start:end].tolist()) if known else None for start, end, known
                             in zip(bounds, bounds[1:], ids.is_valid().to_pylist())], pa.string())

        self.encode, self.count, self.decode = encode, count, decode


def document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of every document, with the model in the TOKENIZER_DIR folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_ids(docs, default_model()).drop("text")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_ids(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """The documents with ``ids``, ``n_tokens`` and ``round_trip``: whether the
    ids decode to the very text.  A null text has null ids and no tokens, an
    empty one has no ids.  Columns of these names are replaced."""
    tokenizer = Tokenizer(docs.sparkSession, model_file)
    encoded = tokenizer.encode(F.col(text_column))
    return docs.withColumns({
        "ids": encoded["ids"],
        "n_tokens": F.size(F.coalesce(encoded["ids"], F.array().cast("array<int>"))).cast("long"),
        "round_trip": encoded["round_trip"]})
