"""The pipeline's stages over a whole table: each keeps a part of its input."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_on_dirty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    tokens = corpus_pipeline.run(spark, odd).cache()
    assert tokens.columns == [*docs.columns, "ids", "n_tokens", "round_trip"]
    assert tokens.where("not round_trip").isEmpty()
    assert 0.3 * docs.count() < tokens.count() < docs.count()
    assert tokens.select(docs.columns).exceptAll(docs).isEmpty()
    assert tokens.count() == tokens.select("text").distinct().count()
