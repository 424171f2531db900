"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq

from curbside.llm.collocations import (BLOCKS_AT_ONCE, TALLY, collocations, count_windows, counted_words,
                                       document_collocations, marks_of, tally_windows, word_number)

COLUMNS = "text string, lang string, phrase int, rank string"


def brute_force(rows, least, share=100, longest=5, top=2000):
    found, words = {}, Counter()
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(piece)
            counts.update(tuple(piece[i:i + k]) for k in range(1, longest + 1) for i in range(len(piece) - k + 1))
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = {}
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(a, inside.get(p[i:i + k], 0))
        kept = []
        for p, a in frequent.items():
            cuts = [(1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside or 100 * inside[p] < share * a:
                kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(kept)[:top], 1):
            yield lang, rank, text.decode(), -a, left, right, words[lang], -score


def texts(seed, size=300):
    """Made-up texts of few words, with every kind of separator."""
    chance = random.Random(seed)
    words = ["one", "Two", "THREE", "fünf", "É", "x y", "s\x1ct", "-", "(a)", "the", "the"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "!\n", "\r", "\x0b", "\x0c;"]
    return [("".join(chance.choice(words) + chance.choice(marks) for _ in range(chance.randrange(40))),
             chance.choice(["en", "de", None])) for _ in range(size)]


ODD = [(None, "en"), ("", "en"), (" ", None), ("...", "fr"), ("the the the the the the " * 20, "en")]


def table(spark, rows):
    return spark.createDataFrame([(text, lang, 1, "mine") for text, lang in rows], COLUMNS)


def test_equals_brute_force(spark):
    rows = texts(1) + ODD + texts(1)[:50]
    for least, share, top in ((5, 100, 2000), (12, 60, 7)):
        found = collocations(table(spark, rows).repartition(7), least=least, share=share, top=top).collect()
        expected = list(brute_force(rows, least, share, top=top))
        assert len(expected) > 10 and sorted(map(tuple, found)) == sorted(expected)


def test_words_that_share_a_number_are_told_apart(spark):
    """At first all words of a length get the same number."""
    number = lambda lang, word, seed: word_number(lang, word, seed) if seed else len(word)
    rows = texts(2, 60)
    assert sorted(map(tuple, collocations(table(spark, rows), least=4, number=number).collect())) == sorted(
        brute_force(rows, 4))


def test_query(spark, tmp_path):
    rows = [("New York is big. New York!", "en")] * 60 + [("york new", None)] * 99
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert list(map(tuple, document_collocations(spark, str(tmp_path)).collect())) == [
        ("en", 1, "new york", 120, 120, 120, 360, 3000)]


def test_empty_table(spark):
    assert collocations(table(spark, [])).count() == 0


def test_a_row_group_holds_few_blocks(spark):
    """Spark reads a row group at once, so it must not grow with the texts of a task."""
    texts = spark.createDataFrame([("a b", f"l{i}") for i in range(30)], "text string, lang string").coalesce(1)
    relation, _ = counted_words(texts, word_number)
    sizes = [found.row_group(i).num_rows for found in (pq.read_metadata(urlparse(path).path)
             for path in relation.inputFiles()) for i in range(found.num_row_groups)]
    assert sum(sizes) == 30 and max(sizes) <= BLOCKS_AT_ONCE


def test_rare_phrases_are_not_counted_by_their_words(spark):
    """They would be most of what is shuffled."""
    texts = spark.createDataFrame([(f"new york. a{i} b{i}", "en") for i in range(200)],
                                  "text string, lang string").repartition(3)
    relation, _ = counted_words(texts, word_number)
    likely = marks_of(relation.mapInArrow(tally_windows(2), TALLY), 200)
    counts = relation.mapInArrow(count_windows(2, likely), "lang string, phrase array<long>, found long").collect()
    assert {tuple(row.phrase) for row in counts} == {tuple(word_number("en", word, 0) for word in ("new", "york"))}
    assert sum(row.found for row in counts) == 200
