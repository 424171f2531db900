"""Embeddings whitened along their principal components.

The eigendecomposition is kept up to date row by row, so no task ever holds a
covariance matrix of raw rows:

1. Each task starts with an empty spectrum and adds its rows one at a time.  A
   row changes the scatter matrix by one centred outer product, and the new
   eigenvalues are the roots of a secular equation.  Directions that the row
   does not touch, and those with equal eigenvalues, are deflated first.
2. Spectra are combined in groups, round by round.  The eigenpairs of one are
   added to the other as further outer products, then the gap between the means.
3. A last pass over all rows projects them on the found directions and solves
   the small problem that is left (Rayleigh-Ritz), which takes away the rounding
   of the many updates.

Vectors are rounded down to multiples of 1/256 first, so counts, sums and
distances from the mean are exact.  Each distinct vector counts once in the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.staging import stage
from curbside.session import fresh_dir

STEPS = 256
COMPONENTS = 4
#: Spectra that one task combines.
COMBINED = 16
#: Relative to the largest eigenvalue: what is taken as equal or as nothing.
ROUNDING = 1e-15
#: Components with less than this share of the variance can't be whitened.
LEAST_SHARE = 1e-12
SPECTRUM = "part long, n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots x of ``1 + sum(weights / (poles - x))``, one above each pole, and
    the differences ``poles[i] - x[j]`` at [j, i], which are exact to the last digits.

    Each root is sought from the nearer of the two poles around it.  A step goes
    to the root of a function with these two poles that has the same value and
    slopes, or halves the bracket if that would leave it.
    """
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    half = (upper - poles) / 2
    beyond = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1) < 0
    from_upper = beyond.copy()
    from_upper[-1] = False
    origin = np.where(from_upper, upper, poles)
    x = np.where(from_upper, -half, half)
    low = np.where(beyond, x, 0)
    high = np.where(beyond, np.where(from_upper, 0, 2 * half), x)
    apart, left = poles - origin[:, None], np.tri(len(poles))
    for _ in range(100):
        gaps = apart - x[:, None]
        terms = weights / gaps
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        terms /= gaps
        slope, left_slope = terms.sum(axis=1), np.einsum("ji,ji->j", terms, left)
        near, far = gaps.diagonal(), upper - origin - x
        a = (near + far) * value - near * far * slope
        b = near * far * value
        c = value - near * left_slope - far * (slope - left_slope)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        ahead = x + step
        ahead = np.where((ahead >= low) & (ahead <= high) & (ahead != 0), ahead, (low + high) / 2)
        settled = np.abs(ahead - x) <= 1e-8 * np.abs(ahead)  # steps square the error
        x = ahead
        if settled.all():
            break
    return origin + x, apart - x[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs after adding the outer product of ``vectors @ z`` with itself.

    ``values`` ascend.  ``vectors`` may be changed in place.
    """
    length = np.linalg.norm(z)
    nothing = ROUNDING * (values[-1] + length * length)
    if length * length <= nothing:
        return values, vectors
    for i in np.flatnonzero(np.diff(values) <= nothing):  # turn equal pairs until z meets one of them only
        both = np.hypot(z[i], z[i + 1])
        if both:
            turn = np.array([[z[i + 1], z[i]], [-z[i], z[i + 1]]]) / both
            vectors[:, i:i + 2] = vectors[:, i:i + 2] @ turn
            z[i], z[i + 1] = 0, both
    met = np.flatnonzero(np.abs(z) * length > nothing)
    if not len(met):
        return values, vectors
    poles = values[met]
    with np.errstate(all="ignore"):  # steps that fail are halvings
        roots, gaps = secular_roots(poles, z[met] ** 2)
    # The weights for which these roots are exact: with them the new vectors are orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    weights = np.sqrt(np.abs(np.prod(gaps / between, axis=0)))
    turn = np.copysign(weights, z[met]) / gaps
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values = values.copy()
    values[met] = roots
    vectors[:, met] = vectors[:, met] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """The count and mean of some rows, and the eigenpairs of their scatter matrix."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def grow(self, vector: np.ndarray) -> None:
        self.values, self.vectors = rank_one_update(self.values, self.vectors, self.vectors.T @ vector)

    def add(self, row: np.ndarray) -> None:
        apart = row - self.mean
        self.n += 1
        self.mean = self.mean + apart / self.n
        self.grow(apart * np.sqrt((self.n - 1) / self.n))

    def combine(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            self.grow(vector * np.sqrt(max(value, 0)))
        apart, n = other.mean - self.mean, self.n + other.n
        self.grow(apart * np.sqrt(self.n / n * other.n))
        self.mean = self.mean + apart * (other.n / n)
        self.n = n

    def row(self, part: int) -> dict[str, list]:
        return {"part": [part], "n": [self.n], "mean": [self.mean], "eigenvalues": [self.values],
                "eigenvectors": [self.vectors.ravel()]}

    @classmethod
    def of(cls, row: dict) -> Spectrum:
        size = len(row["mean"])
        return cls(row["n"], np.array(row["mean"]), np.array(row["eigenvalues"]),
                   np.array(row["eigenvectors"]).reshape(size, size))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one per row."""
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def spectrum_of(fit: DataFrame) -> Spectrum:
    """The spectrum of all rows ``x``, which must not be empty."""
    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for row in matrix(batch) if batch.num_rows else ():
                found = found or Spectrum.empty(len(row))
                found.add(row)
        if found:
            yield pa.RecordBatch.from_pydict(found.row(TaskContext.get().partitionId()))

    def combine(table: pa.Table) -> pa.Table:
        first, *others = sorted(table.to_pylist(), key=lambda row: row["part"])
        found = Spectrum.of(first)
        for other in others:
            found.combine(Spectrum.of(other))
        return pa.Table.from_pydict(found.row(first["part"] // COMBINED))

    spectra = fit.mapInArrow(decompose, SPECTRUM).checkpoint()
    while spectra.count() > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / COMBINED)).applyInArrow(combine, SPECTRUM).checkpoint()
    return Spectrum.of(spectra.first().asDict())


def scatter(fit: DataFrame, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Sums of products of the centred rows, projected on ``directions``."""
    i, j = np.triu_indices(directions.shape[1])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                projected = (matrix(batch) - mean) @ directions
                total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    found = np.zeros((directions.shape[1],) * 2)
    for row in fit.mapInArrow(multiply, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        found[row[0], row[1]] = found[row[1], row[0]] = row[2]
    return found


@dataclass
class Whitening:
    """A fitted transformation.  ``scaled`` has one column per component: the unit
    eigenvector over the square root of its eigenvalue, NaN if that is nothing."""

    n: int
    sums: list[int]
    explained: np.ndarray
    scaled: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the rows ``x`` (lists of long, all of one length); None if there are none."""
    first = fit.first()
    if first is None:
        return None
    size = len(first.x)
    n, *sums = fit.agg(F.count("*"), *(F.sum(F.col("x")[i]) for i in range(size))).first()
    found = Whitening(n, sums, np.zeros(0), np.zeros(0), 0.0)
    basis, _ = np.linalg.qr(spectrum_of(fit).vectors)
    values, turns = np.linalg.eigh(scatter(fit, found.mean, basis) / n)
    total = values.sum()
    values, vectors = values[::-1][:components], (basis @ turns)[:, ::-1][:, :components]
    flat = values <= LEAST_SHARE * total
    found.explained = values / total if total > 0 else np.full(len(values), np.nan)
    found.scaled = vectors / np.sqrt(np.where(flat, np.nan, values))
    sound = found.scaled[:, ~flat]
    if sound.size:
        found.identity_error = float(np.abs(scatter(fit, found.mean, sound) / n - np.eye(sound.shape[1])).max())
    return found


def stepped(vector: Column) -> Column:
    """The vector as whole steps, or null if an entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite & (F.size(vector) > 0),
                  F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def whitened(rows: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS,
             keep: list[str] | None = None) -> tuple[DataFrame, Whitening | None]:
    """One row per vector: ``doc`` (the columns in ``keep``, default all), ``x``
    (the vector in whole steps) and ``whitened``, its value on each component.

    Rows whose vector is null, empty, or has null or non-finite entries are left
    out.  Repeated vectors get equal values and count once in the fit.  Components
    without variance give NaN.  An empty table gives an empty result and no model.
    Vectors of different lengths are an error.
    """
    spark = rows.sparkSession
    store = stage(rows, "vectors", keep, x=stepped(F.col(vector_column))).where("x is not null")
    path = fresh_dir(spark, "distinct-vectors")
    store.select("x").distinct().write.parquet(path)
    model = fit_whitening(spark.read.schema("x array<long>").parquet(path), components)
    if model is None:
        return store.select("doc", "x", F.array().cast("array<double>").alias("whitened")), None
    mean, scaled = model.mean, model.scaled

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        found = (x.flatten().to_numpy().reshape(len(x), len(mean)) - mean) @ scaled
        return pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(pa.list_(pa.float64()))

    return store.select("doc", "x", project("x").alias("whitened")), model


def squared_distance(x: Column, model: Whitening) -> Column:
    """The exact squared distance of n times ``x`` from the sums, null beyond a long."""
    apart = F.zip_with(x, F.lit(model.sums), lambda a, s: (a * model.n - s).cast("decimal(19,0)"))
    total = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda t, a: (t + a * a).cast("decimal(38,0)"))
    return total.try_cast("long")


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the leading components, a row each, with the quality of the fit."""
    found, model = whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), keep=["vec_id"])
    model = model or Whitening(0, [], np.zeros(0), np.zeros(0), 0.0)
    number = lambda value: F.when(~F.isnan(value), value)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (found.withColumn("deviation", squared_distance(F.col("x"), model))
                 .select(F.col("doc.vec_id"), "deviation", F.posexplode("whitened").alias("place", "value"))
                 .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                         "deviation", number(F.col("value")).alias("whitened"),
                         number(explained[F.col("place")]).alias("explained"),
                         F.lit(model.identity_error).alias("identity_error")))
