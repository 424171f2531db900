"""Benchmark passages in documents against a brute-force search of all windows."""

from __future__ import annotations

import random
import re

from curbside.llm.decontamination import find_contamination, without_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items):
    found = split(text)
    hit, matched = set(), set()
    for item_id, item in items:
        item = split(item)
        size = min(13, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i:i + size]) in windows:
                hit.update(range(i, i + size))
                matched.add(item_id)
    return len(found), len(hit), sorted(matched), bool(hit) and 20 * len(hit) >= len(found)


def made_up_corpus():
    """Random words with spliced passages of the benchmark, some cut short or
    with one word changed."""
    pick = random.Random(11)
    word = lambda: pick.choice("alpha Beta GAMMA delta été Straße 42 o'clock x".split())
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([13, 14, 40, 25, 20, 12, 4, 1])]
    items += [(20, items[2][1]), (21, None), (22, " ... ")]
    docs = [(100, None), (101, ""), (102, "?!"), (103, "alpha"), (104, text(4000) + " " + items[3][1])]
    for k in range(40):
        passage = pick.choice(items)[1] or ""
        parts = passage.split(" ")
        cut = parts[pick.randrange(3):len(parts) - pick.randrange(3)]
        if k % 4 == 0 and cut:
            cut[len(cut) // 2] = "changed"
        docs.append((k, text(pick.randrange(30)) + ",\n" + "  ".join(cut).upper() + "-" + text(pick.randrange(300))))
    return docs, items


def check(spark, documents, docs, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(documents(docs), benchmark).collect()
    got = {r.doc.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in found}
    want = {i: brute_force(text, items) for i, text in docs}
    assert got == want
    kept = without_contamination(documents(docs), benchmark)
    assert kept.columns == documents([]).columns
    assert {r.doc_id for r in kept.collect()} == {i for i in want if not want[i][3]}


def test_long_items_only(spark, documents):
    docs, items = made_up_corpus()
    long = [(i, text) for i, text in items if len(split(text)) not in range(1, 13)]
    check(spark, documents, docs, long)


def test_short_items_too(spark, documents):
    check(spark, documents, *made_up_corpus())


def test_without_rows(spark, documents):
    check(spark, documents, [], [(1, "a b c")])
    check(spark, documents, [(1, "a b c"), (2, None)], [])
