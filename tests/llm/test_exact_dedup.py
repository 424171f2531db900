"""Exact duplicates against a brute-force grouping in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from curbside.llm.exact_dedup import find_duplicates, without_duplicates

ROWS = [(1, "one two"), (2, "one  two"), (3, "onetwo"), (4, None), (5, ""), (6, " \t\n"),
        (7, "one two"), (8, "x" * 100_000), (9, "x" * 100_000), (None, "one   two  "),
        (None, "lonely"), (10, "same"), (10, "same"), (11, "Same")]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    out = []
    for i, text in rows:
        bare = re.sub(r"[ \t-\r]", "", text or "")
        out.append((i, min(groups[bare])[3], len(groups[bare]), hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(result):
    rows = result.select("doc.doc_id", "keep_id", "group_size", "digest").collect()
    return sorted((tuple(r) for r in rows), key=repr)


def test_groups_match_brute_force(documents):
    result = find_duplicates(documents(ROWS)).cache()
    assert found(result) == expected(ROWS)
    kept = result.where("kept")
    assert kept.count() == kept.select("digest").distinct().count() == 7


def test_kept_documents_have_their_own_columns(documents):
    docs = documents(ROWS)
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.kept for r in kept.collect()} == {"mine"}
    assert kept.where("doc_id = 10").count() == 1


def test_different_texts_under_one_digest_stay_apart(documents):
    """With a digest of one letter, only the comparison of bytes tells texts apart."""
    weak = lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1)
    sizes = lambda rows: sorted((repr(r[0]), repr(r[1]), r[2]) for r in rows)
    assert sizes(found(find_duplicates(documents(ROWS), digest=weak))) == sizes(expected(ROWS))


def test_many_partitions_in_a_folder_with_a_space(documents, spark, tmp_path, monkeypatch):
    """The state of 200 partitions takes little disk beside its few rows."""
    for module in ("staging", "exact_dedup"):
        monkeypatch.setattr(f"curbside.llm.{module}.fresh_dir",
                            lambda spark, name: str(tmp_path / "shared folder" / name))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert found(find_duplicates(documents(ROWS))) == expected(ROWS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < 50_000_000


def test_empty_table(documents):
    assert find_duplicates(documents([])).count() == 0
