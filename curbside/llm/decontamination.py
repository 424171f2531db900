"""Finds benchmark passages in training documents by winnowing.

Two texts that share ``SPAN`` words share all runs of ``GRAM`` words within
them.  Of every ``SPAN - GRAM + 1`` such runs in a row, winnowing keeps the one
with the smallest hash.  A shared span yields the same smallest hash on both
sides, so none is missed, while about a fifth of the hashes need a join.

Hits are then extended: each word window around a matching hash is compared,
as text, with the windows of the benchmark items.  A benchmark item shorter
than ``SPAN`` words is one window of its own and is looked up as a whole.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.staging import small, stage, without_rows

SPAN = 13
GRAM = 5
#: Digits, letters and everything beyond ASCII make words; this stands between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def places(listed: Column, size: int) -> Column:
    """0, 1, ... for each run of ``size`` elements."""
    starts = F.sequence(F.lit(0), F.size(listed) - size)
    return F.when(F.size(listed) >= size, starts).otherwise(F.array().cast("array<int>"))


def run(listed: Column, start: Column, size: int) -> list[Column]:
    """Elements one by one: slicing an array would copy it for every start."""
    return [F.get(listed, start + k) for k in range(size)]


def gram_hashes(folded: Column) -> Column:
    return let(folded, lambda folded: F.transform(
        places(folded, GRAM), lambda i: F.xxhash64(*run(folded, i, GRAM))))


def winnowed(folded: Column) -> Column:
    """The smallest hash of every window, each once."""
    width = SPAN - GRAM + 1
    return let(gram_hashes(folded), lambda hashes: F.array_distinct(F.transform(
        places(hashes, width), lambda i: F.least(*run(hashes, i, width)))))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(window, size, items): each distinct word window and the items that have it."""
    listed = benchmark.select("item_id", exact_words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(SPAN))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return (listed.where(F.size("words") > 0)
                  .select("item_id", "words", size.alias("size"), F.explode(starts).alias("start"))
                  .select("item_id", "size", F.array_join(
                      F.slice("words", F.col("start"), F.col("size")), " ").alias("window"))
                  .groupBy("window", "size").agg(F.collect_set("item_id").alias("items")))


def fingerprinted(docs: DataFrame, text_column: str) -> DataFrame:
    """Stage the documents with their word counts and winnowed hashes.  Upper
    case stands for both cases here; the comparison of windows is exact."""
    found = let(words(F.upper(text_column)), lambda folded: F.struct(
        F.size(folded).alias("n_words"), winnowed(folded).alias("prints")))
    return stage(docs, "decontamination", found=found)


def windows_around_hits(store: DataFrame, benchmark: DataFrame, text_column: str) -> DataFrame:
    """(row, start, size, window) near every hash that the benchmark also has."""
    prints = (benchmark.select(F.explode(winnowed(words(F.upper("text")))).alias("print"))
                       .distinct().checkpoint())
    hits = (store.select("row", F.explode("found.prints").alias("print"))
                 .join(small(prints), "print")
                 .groupBy("row").agg(F.collect_set("print").alias("hits")).checkpoint())
    text = F.col("doc")[text_column]
    width = SPAN - GRAM + 1
    near = let(gram_hashes(words(F.upper(text))), lambda hashes: F.array_distinct(F.flatten(F.transform(
        F.filter(places(hashes, 1), lambda i: F.array_contains("hits", F.get(hashes, i))),
        lambda i: F.sequence(F.greatest(i - (width - 1), F.lit(0)), F.least(i, F.size(hashes) - width))))))
    return store.join(small(hits), "row").select("row", F.inline(windows(exact_words(text), near, SPAN)))


def exact_words(text: Column) -> Column:
    return words(F.translate(text, UPPER, LOWER))


def windows(listed: Column, starts: Column, size: int) -> Column:
    """(start, size, window) for each start, as an array: the words of a long
    text are not copied for every window."""
    return let(listed, lambda listed: F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.lit(size).alias("size"),
        F.concat_ws(" ", *run(listed, i, size)).alias("window"))))


def windows_of_size(store: DataFrame, size: int, text_column: str) -> DataFrame:
    """Every window of ``size`` words, for items as short as that."""
    found = let(exact_words(F.col("doc")[text_column]),
                lambda listed: windows(listed, places(listed, size), size))
    return store.select("row", F.inline(found))


def covered(spans: Column) -> Column:
    """How many words lie in at least one span (start, end), end exclusive."""
    def add(total, span):
        fresh = span["end"] - F.greatest(total["end"], span["start"])
        return F.struct((total["words"] + F.greatest(fresh, F.lit(0))).alias("words"),
                        F.greatest(total["end"], span["end"]).alias("end"))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), start, add, lambda total: total["words"])


def benchmark_hits(store: DataFrame, benchmark: DataFrame, text_column: str) -> DataFrame:
    """(row, n_hit, items) for each staged document with a benchmark window."""
    windows = item_windows(benchmark).checkpoint()
    candidates = windows_around_hits(store, benchmark, text_column)
    for short in windows.where(F.col("size") < SPAN).select("size").distinct().collect():
        candidates = candidates.union(windows_of_size(store, short["size"], text_column))
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    return (candidates.join(small(windows), ["window", "size"])
                      .groupBy("row").agg(F.collect_set(span).alias("spans"),
                                          F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
                      .select("row", covered(F.col("spans")).cast("long").alias("n_hit"), "items").checkpoint())


def mostly_known(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words stand in the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per document: ``doc`` (its columns), ``n_words``, ``n_hit``
    (words inside a window of a benchmark item), ``items`` (the ids of those
    items) and ``contaminated`` (at least a twentieth of its words hit).

    A null or empty text has no words and is never contaminated; a null or
    empty item matches nothing.  Repeated items count once per id.
    """
    store = fingerprinted(docs, text_column)
    hits = benchmark_hits(store, benchmark, text_column)
    n_words, n_hit = F.col("found.n_words").cast("long"), F.coalesce("n_hit", F.lit(0))
    return store.join(small(hits), "row", "left").select(
        "doc", n_words.alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
        mostly_known(n_hit, n_words).alias("contaminated"))


def without_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    store = fingerprinted(docs, text_column)
    hits = benchmark_hits(store, benchmark, text_column)
    counts = store.select("row", "found.n_words").join(small(hits), "row")
    return without_rows(store, counts.where(mostly_known(F.col("n_hit"), F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")
