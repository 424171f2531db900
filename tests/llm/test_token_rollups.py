"""Totals kept by changes against totals counted anew."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from curbside.llm.token_rollups import TokenRollup, signed_changes, token_counts

SCHEMA = "doc_id long, source string, lang string, tokenizer string, tokens long"
BEFORE = [(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", 7), (4, "b", "de", "v1", 0),
          (5, "gone", "en", "v1", 3), (6, "a", "en", "v1", 1), (6, "a", "en", "v1", 1), (None, "a", "en", "v1", 2)]
AFTER = [(1, "a", "en", "v1", 12), (2, "b", "en", "v1", 5), (3, None, None, "v2", 8), (4, "b", "de", "v1", 0),
         (6, "a", "en", "v1", 1), (7, "new", None, "v1", 100), (None, "a", "en", "v1", 2)]


def counted(rows):
    totals = {}
    for _, *group, tokens in rows:
        documents, before = totals.get(tuple(group), (0, 0))
        totals[tuple(group)] = documents + 1, before + tokens
    return totals


def read(rollup):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in rollup.totals().collect()}


def test_changes_lead_to_the_new_totals(spark, tmp_path):
    before, after = spark.createDataFrame(BEFORE, SCHEMA), spark.createDataFrame(AFTER, SCHEMA)
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert read(rollup) == {}
    assert rollup.commit("day-1", before.withColumn("sign", F.lit(1)))
    assert read(rollup) == counted(BEFORE)
    changes = signed_changes(before, after)
    assert changes.where("doc_id = 4").isEmpty()
    assert rollup.commit("day-2", changes)
    assert not rollup.commit("day-2", changes)
    assert read(rollup) == counted(AFTER)


def test_a_failed_attempt_leaves_no_trace(spark, tmp_path):
    before = spark.createDataFrame(BEFORE, SCHEMA).withColumn("sign", F.lit(1))
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    broken = before.withColumn("tokens", F.raise_error(F.lit("made to fail")).cast("long"))
    try:
        rollup.commit("day-1", broken)
    except Exception as error:
        assert "made to fail" in str(error)
    assert read(rollup) == {}
    assert rollup.commit("day-1", before) and read(rollup) == counted(BEFORE)


def test_counts(spark):
    docs = spark.createDataFrame([(1, None, "s", "en", 9), (2, "Hello world", "s", "en", 9)],
                                 "doc_id long, text string, source string, lang string, tokens long")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert {r.doc_id: r.tokens for r in token_counts(docs, model, "v1").collect()} == {1: 0, 2: 2}
