"""The line classifier against enumeration of all labellings, and on held-out documents."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from curbside.llm.line_quality import Chains, fit, held_out, score


def enumerate_labels(unary, stay):
    good, same, total = np.zeros(len(unary)), np.zeros(len(unary)), 0.0
    for labels in itertools.product([0, 1], repeat=len(unary)):
        agree = [a == b for a, b in zip(labels, labels[1:])]
        weight = math.exp(np.dot(labels, unary) + stay * sum(agree))
        total += weight
        good += weight * np.array(labels)
        same += weight * np.array([1, *agree])
    return good / total, same / total


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    documents = [rng.normal(size=n) * 2 for n in (3, 1, 6, 3, 8)]
    chains = Chains(np.array([len(d) for d in documents]))
    for stay in (1.3, -0.4):
        good, same = chains.marginals(np.concatenate(documents), stay)
        want = [enumerate_labels(d, stay) for d in documents]
        assert np.allclose(good, np.concatenate([w[0] for w in want]))
        assert np.allclose(same, np.concatenate([w[1] for w in want]))


def test_held_out_documents(spark, documents):
    """Made-up prose is good; made-up tables, symbols and repetitions are bad."""
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefghij"), rng.integers(2, 9)))
    rows, labels = [], []
    for i in range(400):
        prose = [" ".join(word() for _ in range(rng.integers(5, 40))).capitalize() + "." for _ in range(4)]
        bad = [[" | ".join(word() for _ in range(9))] * 4, [(word() + " ") * 30], ["$$$ ".join(word() for _ in range(20))]]
        quality = int(i % 4 > 0)
        rows.append((i, "\n".join(prose if quality else prose[:1] + bad[i % 3] * 3)))
        labels.append((i, quality, "also here"))
    rows += [(None, "No id."), (900, None), (901, ""), (902, "\n" * 50), (903, "Very long. " * 20_000), (1, "Repeated id.")]
    labels += [(None, 1, ""), (5, None, ""), (1, 1, "")]
    docs = documents(rows)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, text string")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.withColumn("score", score(model, F.col("text"))).cache()
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()
    test = scored.where(held_out(F.col("doc_id")) & (F.col("doc_id") < 400)).collect()
    right = sum((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in test)
    assert len(test) > 50 and right >= 0.95 * len(test)


def test_without_labels_nothing_is_rejected(spark, documents):
    docs = documents([(1, "a"), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert fit(docs, labels) is None
    assert docs.where(score(None, F.col("text")) >= 0.3).count() == 2
