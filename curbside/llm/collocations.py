"""Phrases whose words stand together more often than chance would have it.

Frequent phrases are mined set by set (SETM).  All occurrences of the frequent
phrases of one length are a relation, sorted by text, piece and position and
persisted in the shared folder.  For each length in turn:

1. every occurrence is merge-joined with the one at the next position of the
   same piece, which gives the occurrences of phrases one word longer;
2. these are counted by phrase, within each block of texts and then over all;
3. a semi-join with the frequent ones leaves the relation of that length.

As the relation is sorted, it is stored as runs: words in a row of which every
window of the current length is a frequent phrase.  Joining neighbours is then
a step along the run, and no occurrence is shuffled, only counts are.  The
semi-join looks phrases up in a table of bits of fixed size, however many there
are.  Where two phrases meet in a bit, a rare one may stay in the relation; it
is counted like any other and falls out by its count.

Most phrases of a language are rare, and counting each by its words would
shuffle several times the texts.  So occurrences are counted by bit first, which
takes a few bytes for each phrase of a block.  Only phrases whose bit was met
often enough, all frequent ones among them, are then counted by their words.

A word stands for itself as a 64-bit number.  Should two words of a language
share one, the numbers are drawn anew, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.session import fresh_dir

LONGEST, LEAST_COUNT, SHARE, TOP = 5, 100, 100, 2000
PIECE_END = r"[.,;:!?\x0A-\x0D]+"
#: Characters of text that one row of the first relation is made from, at most.
BLOCK_CHARS = 3_000_000
#: Blocks and texts that a Python worker gets at once.
BLOCKS_AT_ONCE, TEXTS_AT_ONCE = 4, 3000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Blocks in a row group of a relation's files; Spark reads up to a whole row group at once.
BLOCK_FILES = {"parquet.block.row.count.limit": str(BLOCKS_AT_ONCE)}
#: Bits in a table of phrases, and in the slices in which it is counted: 2 to these powers.
MARK_BITS, SLICE_BITS = 27, 16
GAP = -1
RELATION = "lang string, ids array<long>, places array<int>"
WORDS = RELATION + ", words array<string>, counts array<long>"
TALLY = "slice int, bits array<smallint>, found array<int>"
BLOCK = pa.schema({"lang": pa.string(), "ids": pa.list_(pa.int64()), "places": pa.list_(pa.int32()),
                   "words": pa.list_(pa.string()), "counts": pa.list_(pa.int64())})


def word_number(lang: str, word: str, seed: int) -> int:
    """A signed 64-bit number for a word; words hold no spaces, so the pair is unambiguous."""
    return xxhash.xxh64_intdigest(f"{lang} {word}", seed) - (1 << 63)


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of a batch by language, in blocks of bounded size."""
    langs, texts = pc.fill_null(batch["lang"], "und"), pc.fill_null(batch["text"], "")
    for lang in langs.unique():
        mine = texts.filter(pc.equal(langs, lang))
        block = np.cumsum(pc.binary_length(mine).to_numpy()) // BLOCK_CHARS
        starts = np.unique(block, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(mine)]):
            yield lang.as_py(), mine.slice(start, end - start)


def used_words(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words occur, and the places renumbered to hold only those."""
    used = np.zeros(size, bool)
    used[places[places != GAP]] = True
    return used, np.append(np.cumsum(used, dtype=np.int32) - 1, np.int32(GAP))[places]


def first_relation(seed: int, number: Callable[[str, str, int], int]):
    """Texts to runs of words, one run per piece, with the words and their counts."""
    def relation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in blocks(batch):
                closed = pc.binary_join_element_wise(pc.ascii_lower(texts), "", "\n")
                spaced = pc.replace_substring_regex(closed, PIECE_END, " \n ")
                words = pc.split_pattern_regex(spaced, "[ \t]+").flatten().dictionary_encode()
                places, known = words.indices.to_numpy(), words.dictionary
                end, nothing = (pc.index(known, value).as_py() for value in ("\n", ""))
                places = np.where(places == end, GAP, places)[places != nothing]
                used, places = used_words(places, len(known))
                known = known.filter(pa.array(used)).to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang], "ids": [np.array([number(lang, word, seed) for word in known], np.int64)],
                    "places": [places], "words": [known],
                    "counts": [np.bincount(places[places != GAP], minlength=len(known))]}, BLOCK)
    return relation


def windows(places: np.ndarray, length: int) -> np.ndarray:
    """Where a window of so many words starts that no gap interrupts."""
    whole = places != GAP
    inside = [whole[i:len(whole) - length + 1 + i] for i in range(length)]
    return np.flatnonzero(reduce(np.logical_and, inside)) if len(whole) >= length else np.zeros(0, np.int64)


def mark(words: list[np.ndarray]) -> np.ndarray:
    """The bit of each phrase, given its first words, its second words and so on."""
    mixed = np.zeros(len(words[0]), np.uint64)
    for word in words:
        mixed = (mixed ^ word.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def runs(places: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The words of the windows at ``starts``: neighbours share a run, others are apart."""
    if not len(starts):
        return np.zeros(0, np.int32)
    breaks = np.flatnonzero(np.diff(starts) != 1)
    first, last = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
    sizes = last - first + length + 1
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1]) - np.repeat(ends - sizes - first, sizes)
    found = places[np.minimum(source, len(places) - 1)]
    found[ends - 1] = GAP
    return found


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch["lang"][i].as_py(), batch["ids"][i].values.to_numpy(), batch["places"][i].values.to_numpy()


def window_bits(ids: np.ndarray, places: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return mark([ids[places[starts + i]] for i in range(length)])


def marked_windows(ids: np.ndarray, places: np.ndarray, length: int, marks: np.ndarray) -> np.ndarray:
    """Where a window starts whose phrase is in the table of bits."""
    starts = windows(places, length)
    bits = window_bits(ids, places, starts, length)
    return starts[marks[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1]


def semi_join(length: int, marks):
    """The relation without occurrences of phrases that are not marked as frequent."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, places in rows(batches):
            starts = marked_windows(ids, places, length, marks.value)
            used, places = used_words(runs(places, starts, length), len(ids))
            if len(places):
                yield pa.RecordBatch.from_pydict({"lang": [lang], "ids": [ids[used]], "places": [places]})
    return keep


def count_windows(length: int, marks):
    """(lang, phrase, found): how often each marked phrase of that length is in the relation."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, places in rows(batches):
            starts = marked_windows(ids, places, length, marks.value)
            if not len(starts):
                continue
            phrase = places[starts].astype(np.int64)
            for i in range(1, length):
                if i > 1:  # numbers without gaps, so that keys stay small
                    phrase = np.unique(phrase, return_inverse=True)[1]
                phrase = phrase * len(ids) + places[starts + i]
            _, example, found = np.unique(phrase, return_index=True, return_counts=True)
            words = ids[places[starts[example][:, None] + np.arange(length)]]
            phrases = pa.FixedSizeListArray.from_arrays(words.ravel(), length).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(found)), "phrase": phrases, "found": found})
    return counted


def tally(bits: np.ndarray) -> pa.RecordBatch:
    """How often each bit was met, in one row for each slice of the table."""
    bits, found = np.unique(bits, return_counts=True)
    slices = bits >> SLICE_BITS
    starts = np.flatnonzero(np.diff(slices, prepend=-1))
    ends = np.append(starts, len(bits)).astype(np.int32)
    within = (bits & (1 << SLICE_BITS) - 1).astype(np.uint16).view(np.int16)
    return pa.RecordBatch.from_pydict({
        "slice": slices[starts].astype(np.int32), "bits": pa.ListArray.from_arrays(ends, within),
        "found": pa.ListArray.from_arrays(ends, found.astype(np.int32))})


def tally_windows(length: int):
    """How often the bits of all phrases of that length are met in the relation."""
    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, places in rows(batches):
            starts = windows(places, length)
            if len(starts):
                yield tally(window_bits(ids, places, starts, length))
    return tallied


def tally_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits of the phrases, each phrase once."""
    for batch in batches:
        if batch.num_rows:
            words = batch["phrase"].flatten().to_numpy().reshape(batch.num_rows, -1)
            yield tally(mark([column.copy() for column in words.T]))


def marks_of(tallies: DataFrame, least: int):
    """A broadcast table of bits, set where a bit was met at least so often."""
    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLICE_BITS, np.int64)
        for batch in batches:
            bits, found = (batch[name].flatten().to_numpy() for name in ("bits", "found"))
            total += np.bincount(bits.view(np.uint16), found, len(total)).astype(np.int64)
        octets = np.packbits(total >= least, bitorder="little")
        yield pa.RecordBatch.from_pydict({"slice": batch["slice"][:1], "octets": [octets.tobytes()]})

    table = np.zeros((1 << MARK_BITS - SLICE_BITS, 1 << SLICE_BITS - 3), np.uint8)
    for part in tallies.groupBy("slice").applyInArrow(often, "slice int, octets binary").toArrow().to_batches():
        for place, octets in zip(part["slice"].to_pylist(), part["octets"]):
            table[place] = np.frombuffer(octets.as_buffer(), np.uint8)
    return tallies.sparkSession.sparkContext.broadcast(table.ravel())


def persisted(rows: DataFrame, name: str, batch_rows: int = BLOCKS_AT_ONCE, **options: str) -> DataFrame:
    """Write the rows and read them back.  Python gets so many rows at once; a row
    of a relation is a block of texts, and Spark's usual 10,000 would be a whole partition."""
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, name)
    usual = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(batch_rows))
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    return spark.read.schema(rows.schema).parquet(path)


def counted_words(texts: DataFrame, number: Callable[[str, str, int], int]) -> tuple[DataFrame, DataFrame]:
    """The first relation, and (lang, id, word, found) of all words."""
    for seed in count():
        relation = persisted(texts.mapInArrow(first_relation(seed, number), WORDS), "words-in-place", TEXTS_AT_ONCE,
                             **BLOCK_FILES)
        words = persisted(relation.select("lang", F.inline(F.arrays_zip("ids", "words", "counts")))
                                  .groupBy("lang", F.col("ids").alias("id"), F.col("words").alias("word"))
                                  .agg(F.sum("counts").alias("found")), "words")
        if words.groupBy("lang", "id").count().where("count > 1").isEmpty():
            return relation.select("lang", "ids", "places"), words


def frequent_phrases(relation: DataFrame, words: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, found) of all phrases up to ``longest`` words found at least so often."""
    found = [words.where(F.col("found") >= least).select("lang", F.array("id").alias("phrase"), "found")]
    for length in range(2, longest + 1):
        frequent = marks_of(found[-1].select("phrase").mapInArrow(tally_phrases, TALLY), 1)
        relation = persisted(relation.mapInArrow(semi_join(length - 1, frequent), RELATION), "phrases-in-place",
                             **BLOCK_FILES)
        likely = marks_of(relation.mapInArrow(tally_windows(length), TALLY), least)
        counts = relation.mapInArrow(count_windows(length, likely), "lang string, phrase array<long>, found long")
        found.append(persisted(counts.groupBy("lang", "phrase").agg(F.sum("found").alias("found"))
                                     .where(F.col("found") >= least), "phrases"))
        for marks in (frequent, likely):
            marks.unpersist()
    return reduce(DataFrame.unionByName, found)


def lowest_cut(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its least surprising cut: l, r and score."""
    size = F.size("phrase")
    part = lambda name: phrases.select("lang", F.col("phrase").alias(name), F.col("found").alias(name[0]))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = (phrases.where(size > 1).withColumnRenamed("found", "a")
                   .withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
                   .withColumn("left", F.slice("phrase", F.lit(1), F.col("cut")))
                   .withColumn("rest", F.slice("phrase", F.col("cut") + 1, size)))
    scored = (cuts.join(part("left"), ["lang", "left"]).join(part("rest"), ["lang", "rest"]).join(totals, "lang")
                  .withColumn("over", exact("a") * exact("n") * 1000).withColumn("under", exact("l") * exact("r"))
                  .withColumn("score", F.expr("over div under")))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    return scored.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "n", "lowest.*")


def longest_use(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, inside): how often the most frequent longer phrase around each one is found."""
    size = F.size("phrase")
    longer = (phrases.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
                     .withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1))))
    return (longer.groupBy("lang", F.slice("phrase", F.col("start"), F.col("length")).alias("phrase"))
                  .agg(F.max("found").alias("inside")))


def spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases as text."""
    each = phrases.select("lang", F.col("phrase").alias("ids"), F.posexplode("phrase").alias("place", "id"))
    texts = (each.join(words.select("lang", "id", "word"), ["lang", "id"]).groupBy("lang", "ids")
                 .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("found")))
    return phrases.withColumnRenamed("phrase", "ids").join(
        texts.select("lang", "ids", F.array_join("found.word", " ").alias("phrase")), ["lang", "ids"]).drop("ids")


def collocations(docs: DataFrame, text: Column | str = "text", lang: Column | str = "lang", longest: int = LONGEST,
                 least: int = LEAST_COUNT, share: int = SHARE, top: int = TOP,
                 number: Callable[[str, str, int], int] = word_number) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a`` (how
    often it is found), ``l`` and ``r`` (its two parts), ``n`` (all words) and ``score``.

    Words are between spaces and tabs, in ASCII lower case, and phrases don't reach
    over punctuation or line ends.  The score is a thousand times how much more
    often the parts meet than if they were independent, at the cut where that is
    least.  A phrase goes if one longer phrase accounts for ``share`` per cent of it.
    A null text has no words, a null language is ``und``, repeated rows count each
    time, and an empty table gives an empty result.
    """
    column = lambda value: F.col(value) if isinstance(value, str) else value
    texts = docs.select(column(lang).cast("string").alias("lang"), column(text).alias("text"))
    relation, words = counted_words(texts, number)
    totals = words.groupBy("lang").agg(F.sum("found").alias("n"))
    phrases = frequent_phrases(relation, words, longest, least)
    kept = (lowest_cut(phrases, totals).join(longest_use(phrases), ["lang", "phrase"], "left")
            .where(F.col("inside").isNull() | (100 * F.col("inside") < share * F.col("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled(kept, words.where(F.col("found") >= least)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading phrases of each language of the documents table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
