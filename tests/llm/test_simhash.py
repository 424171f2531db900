"""SimHash fingerprints and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from curbside.llm import simhash
from curbside.llm.simhash import find_near_duplicates, fingerprint, links_below, without_near_duplicates


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=3):
    """Labels by comparing all pairs until nothing changes."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_fingerprint():
    texts = [None, "", " \n", "One", "One TWO", "a b c", "ÄÖ ß x É d", "a b c a b c a b c",
             "long words " * 30_000]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def clustered(seed, centres, each, flips):
    pick = random.Random(seed)
    prints = set()
    for _ in range(centres):
        centre = pick.getrandbits(64)
        for _ in range(each):
            prints.add(centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, flips))))
    return sorted(prints)


def test_links_connect_what_close_pairs_connect():
    for seed, flips in ((1, 2), (2, 3), (3, 5)):
        prints = clustered(seed, 12, 15, flips)
        a, b = links_below(np.array(prints, np.uint64), 3)
        assert len(a) < len(prints)
        label = {p: p for p in prints}
        label.update(zip(a.tolist(), b.tolist()))
        want = components(prints)
        groups = {}
        for p, w in zip(prints, want):
            groups.setdefault(w, set()).add(label[p])
        assert all(len(g) == 1 for g in groups.values())
        assert len(set(label.values())) == len(groups)


def test_components_match_brute_force_with_split_nodes(spark, monkeypatch):
    """Small nodes force the index to split them several times."""
    monkeypatch.setattr(simhash, "NODE_SIZE", 12)
    prints = clustered(4, 10, 20, 3)
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    nodes = simhash.upper_nodes(rows, 3)
    assert nodes.groupBy("mask", "pattern").count().where("count > 12").isEmpty()
    links = nodes.repartition(3, "mask", "pattern").sortWithinPartitions("mask", "pattern").select(
        "mask", "pattern", "print").mapInArrow(simhash.search(3), "a long, b long")
    found = {r.node % (1 << 64): r.component for r in simhash.connected_components(links).collect()}
    groups = {}
    for p, w in zip(prints, components(prints)):
        groups.setdefault(w, set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({min(g) for g in groups.values()}) == len(groups)


def test_near_duplicates_of_documents(documents):
    pick = random.Random(5)
    long = [f"w{pick.randrange(10**6)}" for _ in range(400)]
    rows = [(9, " ".join(long)), (4, " ".join(long[:-1])), (12, " ".join(long) + " END"), (5, None),
            (3, " "), (6, "something else entirely"), (None, "no id"), (7, "twice"), (7, "twice")]
    prints = [plain_fingerprint(t) for _, t in rows]
    label = components(prints)
    result = find_near_duplicates(documents(rows)).select("doc.doc_id", "print", "component_id", "kept").collect()
    want = sorted((i, prints[k], min([rows[m][0] for m in range(len(rows)) if label[m] == label[k] and rows[m][0]],
                                     default=None)) for k, (i, _) in enumerate(rows) if i)
    assert sorted((r.doc_id, r.print % (1 << 64), r.component_id) for r in result if r.doc_id) == want
    assert sum(r.kept for r in result) == len(set(label))
    kept = without_near_duplicates(documents(rows))
    assert kept.columns == documents([]).columns and kept.count() == len(set(label))


def test_empty_table(documents):
    assert find_near_duplicates(documents([])).count() == 0
