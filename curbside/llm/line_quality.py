"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad.  Its own features and those of the
lines next to it speak for one or the other, and neighbouring lines tend to
share a label.  The forward-backward algorithm gives each line its probability
of being good; the mean over a document, weighted by line length, is the
document's score.

The features measure how a line is written (symbols, capitals, digits, marks,
repeated words, word lengths), not what it says, so one model serves all
languages.  Training needs only document labels, which every line of a document
inherits.  It runs on a bounded sample of labelled documents; scoring reads
whole texts inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

#: Labelled documents that training reads at most.
TRAINING_DOCUMENTS = 6000
STEPS = 300
REJECT_BELOW = 0.3

#: Groups of bytes whose share of a line is a feature.
BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|<>{}[]=\\/_~^`",
               b"#$%&*@+", b".,;:", b" \t"]
OWN_FEATURES = len(BYTE_GROUPS) + 5


def line_features(text: str) -> np.ndarray:
    """A row per line: a constant, its own features, the previous and next line's."""
    lines = text.encode().split(b"\n")
    own = np.zeros((len(lines) + 2, OWN_FEATURES), np.float32)
    for row, line in enumerate(lines, 1):
        words = line.split()
        size, count = max(len(line), 1), max(len(words), 1)
        own[row] = [*(1 - len(line.translate(None, group)) / size for group in BYTE_GROUPS),
                    1 - len(set(words)) / count, sum(map(eq, words, words[1:])) / count,
                    min(sum(map(len, words)) / count / 20, 2), min(len(words) / 50, 1), not words]
    own = np.sqrt(own)
    return np.hstack([np.ones((len(lines), 1), np.float32), own[1:-1], own[:-2], own[2:]])


class Chains:
    """Documents of any lengths, laid out so that the lines at one position of
    all documents are adjacent: longest document first, no padding."""

    def __init__(self, lengths: np.ndarray):
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        self.document = np.repeat(np.arange(len(lengths)), lengths)
        position = np.arange(len(self.document)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.alive = np.bincount(position)
        self.start = np.cumsum(self.alive) - self.alive
        self.place = self.start[position] + rank[self.document]

    def marginals(self, unary: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
        """From each line's log odds of being good: its probability of being
        good, and of its having the label of the line before (1 for a first
        line).  Messages between lines are log odds too."""
        def pass_on(odds):
            return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)

        own = np.empty(len(unary))
        own[self.place] = unary
        before, after, same = np.zeros_like(own), np.zeros_like(own), np.ones_like(own)
        steps = [(slice(last, last + n), slice(this, this + n))
                 for last, this, n in zip(self.start, self.start[1:], self.alive[1:])]
        for last, this in steps:
            before[this] = pass_on(before[last] + own[last])
        for last, this in reversed(steps):
            after[last] = pass_on(after[this] + own[this])
            left, right = before[last] + own[last], after[this] + own[this]
            same[this] = odds_to_share(np.logaddexp(left + right, 0) + stay - np.logaddexp(left, right))
        return odds_to_share(before + own + after)[self.place], same[self.place]


def odds_to_share(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


@dataclass
class LineModel:
    """Weights for "this line is good", and ``stay``, for two neighbours with
    the same label."""
    weights: np.ndarray
    stay: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1 for each text; a null or empty text is one empty line."""
        texts = [text or "" for text in texts]
        if not texts:
            return np.zeros(0)
        unary = [line_features(text) @ self.weights for text in texts]
        chains = Chains(np.array([len(lines) for lines in unary]))
        good, _ = chains.marginals(np.concatenate(unary), self.stay)
        length = np.array([max(len(line), 1) for text in texts for line in text.split("\n")])
        return (np.bincount(chains.document, good * length)
                / np.bincount(chains.document, length))


def train(documents: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> LineModel:
    """Maximise the likelihood of the line labels, by Adam.  Each document
    weighs the same, however many lines it has."""
    chains = Chains(np.array([len(lines) for lines in documents]))
    features = np.concatenate(documents)
    target = labels[chains.document]
    weight = (1 / np.bincount(chains.document) / len(documents))[chains.document]
    theta, speed, size = (np.zeros(features.shape[1] + 1) for _ in range(3))
    for step in range(1, steps + 1):
        good, same = chains.marginals(features @ theta[:-1], theta[-1])
        slope = np.append((weight * (target - good)) @ features, weight @ (1 - same)) - 1e-5 * theta
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        theta += 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-1], float(theta[-1]))


@F.arrow_udf(ArrayType(ArrayType(FloatType())))
def features_of(texts: pa.Array) -> pa.Array:
    return pa.array([line_features(t.as_py() or "").tolist() for t in texts],
                    pa.list_(pa.list_(pa.float32())))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """Learn from documents (doc_id, text) with labels (doc_id, quality 0 or 1).

    At most ``max_documents`` labels are used, picked by a hash of the id, and
    rows without an id or a label are not.  Without both labels there is
    nothing to learn, and the result is None.
    """
    usable = labels.where("doc_id is not null and quality is not null")
    picked = (usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                .select("quality", features_of("text").alias("lines"))
                .limit(2 * max_documents).toPandas())
    if rows["quality"].nunique() < 2:
        return None
    return train([np.stack(lines) for lines in rows["lines"]], rows["quality"].to_numpy())


def score(model: LineModel | None, text: Column) -> Column:
    """The quality of each text; without a model every text gets 1."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())
    return quality(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, never used in training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def corpus_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> LineModel | None:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return fit(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A score for every document, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = corpus_model(spark, docs, tables_dir)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score(model, F.col("text")).alias("score"))
                .withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int")))


def without_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that score at least REJECT_BELOW."""
    model = corpus_model(spark, docs, tables_dir)
    return docs.where(score(model, F.col("text")) >= REJECT_BELOW)
