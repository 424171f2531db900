"""Token ids of a corpus as Arrow files of equal-length sequences.

A training job wants any sequence of any file at once.  So the ids of all
documents, each with an end id, are written one after the other in id order and
cut into sequences of one length.  A file is an Arrow stream file whose batches
hold fixed-size lists, uncompressed: opened through a memory map, a sequence is
a view of the file and nothing is copied or decoded.  Each sequence has ``ids``,
``mask`` (false where the last sequence of a file is padded) and ``ends`` (true
at the last id of a document, as the end id can occur in texts as well).

Spark deals the documents out by ranges of their ids, and each task writes one
file, batch by batch.  The index beside the files names those that count, so
what a lost task left behind is never read.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.session import filesystem, fresh_dir

SEQUENCE_LENGTH = 2048
END_ID = 2
#: Sequences in a batch, which is what a writer holds in memory.
BATCH_SEQUENCES = 256
#: Words that a Python worker remembers before it forgets those not seen for as
#: long, about 200 bytes each, and the longest such word.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 48

#: Unicode's white space.  Byte-level BPE never joins a character that is none
#: with white space after it, so a text can be cut there without changing its ids.
WHITE = "\t-\r \x85\xa0  -     　"
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Nor does it join a letter or digit with punctuation up to the end of a word.
PUNCTUATED = re.compile(r"(.*[A-Za-z0-9À-ÖØ-öø-ÿ])([!-/:-@\[-`{-~]+)", re.DOTALL)


class Encoder:
    """Encodes texts with one byte-level BPE tokenizer, remembering words."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.dtype = id_type(self.tokenizer)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        ids = self.known.get(word) or self.older.get(word)
        if ids is None:
            parts = PUNCTUATED.fullmatch(word)
            if parts and len(word) <= REMEMBERED_LENGTH:
                ids = self.word(parts[1]) + self.word(parts[2])
            else:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
                ids = np.array(found, self.dtype).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.added):  # matched across words
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known = self.known
        return np.frombuffer(b"".join([known.get(word) or self.word(word) for word in WORD.findall(text)]),
                             self.dtype)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> Encoder:
    """The encoder of this Python worker: later tasks find the words of earlier ones."""
    return Encoder(tokenizer)


def id_type(tokenizer: Tokenizer) -> np.dtype:
    """The narrowest type that holds every id."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


class SequenceWriter:
    """Writes documents one after the other into a file of sequences."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        lists = lambda kind: pa.list_(kind, length)
        self.length, self.dtype = length, dtype
        self.schema = pa.schema({"ids": lists(pa.from_numpy_dtype(dtype)), "mask": lists(pa.bool_()),
                                 "ends": lists(pa.bool_())})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.pieces: list[np.ndarray] = []
        self.ends: list[int] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.pieces.append(ids)
        self.size += len(ids)
        self.ends.append(self.size - 1)
        batches = self.size // (self.length * BATCH_SEQUENCES)
        if batches:
            self.write(batches * BATCH_SEQUENCES)

    def write(self, sequences: int) -> None:
        """Write so many sequences, the last of them padded if need be."""
        ids, total = np.concatenate(self.pieces), sequences * self.length
        ends = np.zeros(max(total, self.size), bool)
        ends[self.ends] = True
        padded = np.zeros(total, self.dtype)
        padded[:self.size] = ids[:total]
        columns = [padded, np.arange(total) < self.size, ends[:total]]
        for start in range(0, total, self.length * BATCH_SEQUENCES):
            part = [pa.FixedSizeListArray.from_arrays(pa.array(c[start:start + self.length * BATCH_SEQUENCES]),
                                                      self.length) for c in columns]
            self.file.write_batch(pa.record_batch(part, schema=self.schema))
        self.pieces, self.ends = [ids[total:]], [end - total for end in self.ends if end >= total]
        self.size = max(0, self.size - total)

    def close(self) -> None:
        if self.size:
            self.write(-(-self.size // self.length))
        self.file.close()


class SequenceFile:
    """A file of sequences, open for random access."""

    def __init__(self, path: str):
        store, name = arrow_path(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.source = pa.memory_map(name) if local else store.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)

    def __enter__(self) -> SequenceFile:
        return self

    def __exit__(self, *error) -> None:
        self.source.close()

    def batch(self, number: int) -> list[np.ndarray]:
        """ids, mask and ends of a batch, one row per sequence.  The ids are a view of the file."""
        batch = self.file.get_batch(number)
        return [column.flatten().to_numpy(zero_copy_only=column is batch["ids"]).reshape(len(column), -1)
                for column in (batch["ids"], batch["mask"], batch["ends"])]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and mask of one sequence; all batches but the last are alike in size."""
        size = self.file.get_batch(0).num_rows
        ids, mask, _ = self.batch(number // size)
        return ids[number % size], mask[number % size]

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of each document in turn, its end id included."""
        begun: list[np.ndarray] = []
        for number in range(self.file.num_record_batches):
            ids, _, ends = (column.reshape(-1) for column in self.batch(number))
            start = 0
            for end in np.flatnonzero(ends) + 1:
                yield np.concatenate([*begun, ids[start:end]]) if begun else ids[start:end]
                begun, start = [], end
            begun.append(ids[start:])


def arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a full path as Hadoop writes it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id",
                    text_column: str = "text", length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Write the documents into ``folder`` and return the index: ``part`` (files
    are in this order), ``file``, ``place`` of the document in it, and ``id``.

    Documents are in ascending order of their id, those without one first and
    those with the same one by a hash of their text.  A null text counts as
    empty, and an empty one is its end id alone.  An empty table has no files.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    store, target = filesystem(spark, folder)
    root = store.makeQualified(target).toString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = writer = None
        place, part = 0, TaskContext.get().partitionId()
        name = f"{root}/part-{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                encoder = worker_encoder(tokenizer.value)
                end = np.array([end_id], encoder.dtype)
                system, path = arrow_path(name)
                system.create_dir(os.path.dirname(path), recursive=True)
                sink = system.open_output_stream(path)
                writer = SequenceWriter(sink, length, encoder.dtype)
            for text in batch["text"]:
                writer.add(np.concatenate([encoder.encode(text.as_py() or ""), end]))
            places = pa.array(range(place, place + batch.num_rows), pa.int64())
            place += batch.num_rows
            yield pa.record_batch({"part": pa.repeat(part, batch.num_rows), "file": pa.repeat(name, batch.num_rows),
                                   "place": places, "id": batch["id"]})
        if writer is not None:
            writer.close()
            sink.close()

    text = F.col(text_column)
    kind = docs.select(id_column).schema[0].dataType.simpleString()
    ordered = (docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("tie"))
                   .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie"))
    index = ordered.drop("tie").mapInArrow(write, f"part long, file string, place long, id {kind}")
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_documents(index: DataFrame) -> DataFrame:
    """What the files hold of each document of the index: ``id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the checksum
    of its ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, name in zip(batch["part"].to_pylist(), batch["file"].to_pylist()):
                with SequenceFile(name) as file:
                    found = [(len(ids), zlib.crc32(ids.astype("<u4"))) for ids in file.documents()]
                sizes, sums = (np.array(column, np.int64) for column in zip(*found))
                yield pa.record_batch({"part": pa.repeat(part, len(found)), "place": np.arange(len(found)),
                                       "before": np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids_crc32": sums})

    # One row per file from here on, up to the documents that the files hold.
    files = index.select("part", "file").distinct().repartition("file")
    held = files.mapInArrow(read, "part long, place long, before long, n_tokens long, ids_crc32 long").checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (held.groupBy("part").agg(F.sum("n_tokens").alias("size"))
                   .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")))
    return (index.join(held, ["part", "place"]).join(F.broadcast(offsets), "part")
                 .select("id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as training sequences, and read them back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_sequences(docs, fresh_dir(spark, "sequences"), tokenizer)
    return read_documents(index).withColumnRenamed("id", "doc_id")
