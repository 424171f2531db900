"""Near duplicates by SimHash, searched through a Gray-order hierarchical index.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes.  Documents whose fingerprints differ in few bits are linked,
and linked documents form a component.

The index is a tree over the distinct fingerprints:

* The upper nodes hold bits that all fingerprints below them share.  To differ
  in at most ``d`` bits, two fingerprints must agree on at least one of ``d+1``
  slices of their bits, so each fingerprint stands below one node per slice,
  and only fingerprints below a common node are compared.  A node with too many
  fingerprints is split again by slices of its remaining bits.
* Below an upper node, fingerprints are sorted by Gray rank, which brings
  similar bit patterns together, and cut into leaves.  Each leaf keeps the mask
  and pattern of the bits that its fingerprints share.  The differences between
  two patterns are a lower bound for all pairs below them; leaves over the
  limit are skipped as a whole.

Spark shuffles fingerprints to their upper nodes; a task holds one node's
fingerprints at a time.  It returns one link per fingerprint at most, to the
smallest one that it reaches below that node, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.components import connected_components
from curbside.llm.staging import stage, without_rows
from curbside.session import shared_dir

BITS = 64
#: Fingerprints below one upper node before it is split again.
NODE_SIZE = 2048
LEAF_SIZE = 32
#: Hashes whose bits are counted at once.
CHUNK = 1 << 16
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: ASCII lower case, words between ASCII white space."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), CHUNK):
        octets = hashes[start:start + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(shingle: int):
    """A column function: text to fingerprint, as a signed 64-bit number."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))
    return simhash


def slices(free: int, parts: int) -> list[int]:
    """The set bits of ``free``, dealt to ``parts`` masks in order."""
    places = [i for i in range(BITS) if free >> i & 1]
    size = -(-len(places) // parts)
    return [sum(1 << i for i in places[k:k + size]) for k in range(0, len(places), size)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def split_nodes(nodes: DataFrame, parts: int, masks: list[int]) -> DataFrame:
    """Put the fingerprints of each node below one child per slice of the bits
    that the node leaves free.  ``masks`` are the shared bits of the nodes."""
    everything = (1 << BITS) - 1
    children = F.lit(None)
    for mask in masks:
        cuts = [signed(mask | part) for part in slices(everything & ~mask, parts)]
        children = F.when(F.col("mask") == signed(mask), F.array(*map(F.lit, cuts))).otherwise(children)
    return (nodes.select("print", F.explode(children.cast("array<long>")).alias("mask"))
                 .withColumn("pattern", F.col("print").bitwiseAND(F.col("mask"))))


def upper_nodes(prints: DataFrame, distance: int) -> DataFrame:
    """(mask, pattern, print): nodes of at most NODE_SIZE fingerprints each,
    such that any two within ``distance`` bits share a node."""
    shared_dir(prints.sparkSession)
    masks = [0]
    full = prints.select("print", F.lit(0).cast("long").alias("mask"))
    ready = None
    while masks:
        nodes = split_nodes(full, distance + 1, masks)
        sizes = nodes.groupBy("mask", "pattern").agg(F.count("*").alias("size"))
        large = sizes.where(F.col("size") > NODE_SIZE).select("mask", "pattern").checkpoint()
        if large.isEmpty():
            return nodes if ready is None else ready.union(nodes)
        small = nodes.join(large, ["mask", "pattern"], "left_anti").select("print", "mask", "pattern")
        ready = small if ready is None else ready.union(small)
        full = nodes.join(large, ["mask", "pattern"], "left_semi").select("print", "mask").distinct()
        masks = [row.mask % (1 << BITS) for row in large.select("mask").distinct().collect()]
    return ready


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in the Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of Gray-sorted fingerprints within ``distance`` bits."""
    starts = np.arange(0, len(prints), LEAF_SIZE)
    common = np.bitwise_and.reduceat(prints, starts)
    mask = ~(np.bitwise_or.reduceat(prints, starts) ^ common)
    for k, start in enumerate(starts):
        apart = np.bitwise_count((common[k:] ^ common[k]) & mask[k:] & mask[k])
        near = starts[k:][apart <= distance]
        others = (near[:, None] + np.arange(LEAF_SIZE)).ravel()
        others = others[others < len(prints)]
        leaf = prints[start:start + LEAF_SIZE]
        i, j = np.nonzero(np.bitwise_count(leaf[:, None] ^ prints[others]) <= distance)
        i, j = i + start, others[j]
        yield i[i < j], j[i < j]


def links_below(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within ``distance`` bits connect: from each
    fingerprint that has one to the first of its component."""
    prints = prints[np.argsort(gray_rank(prints))]
    pairs = list(close_pairs(prints, distance))
    i, j = (np.concatenate(side) for side in zip(*pairs))
    label = np.arange(len(prints))
    while len(i) and (label[i] != label[j]).any():
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, label[i], least)
        np.minimum.at(label, label[j], least)
        label = label[label]
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def search(distance: int):
    """For mapInArrow over nodes that are sorted within each partition."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("mask", "pattern", "print")])
            rest = np.concatenate([rest, rows], axis=1)
            ends = node_ends(rest)
            done = ends[-2] if len(ends) > 1 else 0
            yield found(rest[:, :done])
            rest = rest[:, done:]
        yield found(rest)

    def node_ends(rows: np.ndarray) -> np.ndarray:
        changes = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        return np.append(np.flatnonzero(changes) + 1, rows.shape[1])

    def found(rows: np.ndarray) -> pa.RecordBatch:
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        if rows.shape[1]:
            ends = node_ends(rows)
            starts = np.append(0, ends[:-1])
            for k in np.flatnonzero(ends - starts > 1):
                one, other = links_below(rows[2, starts[k]:ends[k]].astype(np.uint64), distance)
                a.append(one)
                b.append(other)
        columns = [pa.array(np.concatenate(side).view(np.int64)) for side in (a, b)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return links


def find_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle: int = 3, distance: int = 3,
                         keep: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (the columns in ``keep``, default all),
    ``print``, ``component_id`` (smallest id reachable over links) and ``kept``
    (one document of each component, the one with the smallest id).

    A null, empty or blank text has the fingerprint 0 and is linked like any
    other.  Rows without an id come last; repeated rows share a fingerprint and
    one of them is kept.  An empty table gives an empty result.
    """
    store = stage(docs, "simhash", keep, print=fingerprints(shingle)(F.col(text_column)))
    return components_of(store, id_column, distance)


def components_of(store: DataFrame, id_column: str, distance: int) -> DataFrame:
    first = F.min(F.struct(F.col("doc")[id_column].isNull().alias("no_id"),
                           F.col("doc")[id_column].alias("id"), "row")).alias("first")
    copies = store.groupBy("print").agg(first).checkpoint()
    nodes = (upper_nodes(copies.select("print"), distance)
             .repartition("mask", "pattern").sortWithinPartitions("mask", "pattern"))
    links = nodes.select("mask", "pattern", "print").mapInArrow(search(distance), "a long, b long")
    components = connected_components(links)
    named = (copies.join(components, copies.print == components.node, "left")
                   .select("print", "first", F.coalesce("component", "print").alias("component"))
                   .checkpoint())
    heads = named.groupBy("component").agg(F.min("first").alias("head"))
    return (store.join(named.join(heads, "component").select("print", "head"), "print")
                 .select("row", "doc", "print", F.col("head.id").alias("component_id"),
                         (F.col("row") == F.col("head.row")).alias("kept")))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each component, with its own columns."""
    store = stage(docs, "simhash", print=fingerprints(shingle)(F.col(text_column)))
    return without_rows(store, components_of(store, id_column, distance).where("not kept"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and component of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_near_duplicates(docs, keep=["doc_id"]).select(
        F.col("doc.doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
