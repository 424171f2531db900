"""Shards of equal size, with the corpus's mixture in each."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbside.llm import sharding
from curbside.llm.sharding import assign_shards, write_shards


def build(spark, sources):
    rows = [(None if i % 97 == 0 else i // 2, s, "x") for i, s in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, source string, shard string")


@pytest.mark.parametrize("bucket_rows", [50_000, 100])
def test_every_shard_has_the_mixture(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", bucket_rows)
    sources = ["hot"] * 1001 + ["b"] * 400 + ["c"] * 123 + [None] * 77 + ["rare"]
    found = assign_shards(build(spark, sources), shards=7).select("doc.source", "shard", "slot").collect()
    shards = {k: [r for r in found if r.shard == k] for k in range(7)}
    sizes = [len(rows) for rows in shards.values()]
    assert sum(sizes) == len(sources) and max(sizes) - min(sizes) <= 1
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        mixture = Counter(r.source for r in rows)
        for source, count in Counter(sources).items():
            assert abs(mixture[source] - count / 7) <= 2


def test_same_seed_same_shards(spark):
    docs = build(spark, ["a", "b"] * 50)
    once, again, other = (sorted(assign_shards(docs, seed=s).select("doc.doc_id", "shard", "slot").collect(), key=repr)
                          for s in (1, 1, 2))
    assert once == again != other


def test_few_rows_and_none(spark):
    assert assign_shards(build(spark, [])).count() == 0
    rows = assign_shards(build(spark, ["a", "a", None]), size=F.lit(5)).select("shard", "slot", "size").collect()
    assert len({r.shard for r in rows}) == 3 and {r.slot for r in rows} == {0}


def test_written_shards(spark, tmp_path):
    docs = build(spark, ["a", "b"] * 50)
    write_shards(assign_shards(docs), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.select(docs.columns).exceptAll(docs).isEmpty() and back.count() == 100
    assert {r["count"] for r in back.groupBy("_shard").count().collect()} == {12, 13}
