"""Whitening against dense eigendecompositions of the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from curbside.llm.whitening import Spectrum, embedding_components, fit_whitening, rank_one_update, whitened

COLUMNS = "vec_id long, embedding array<double>, x string, doc string, whitened int"


def vectors(spark, rows):
    """Embeddings with extra columns whose names the operator also uses."""
    lists = [(i, v and [c if c is None else float(c) for c in v]) for i, v in rows]
    return spark.createDataFrame([(i, v, "mine", "too", 1) for i, v in lists], COLUMNS)


@pytest.mark.parametrize("values,z", [
    ([0, 0, 0, 0], [1, 2, 3, 4]), ([1, 2, 3, 4], [0, 0, 0, 0]), ([1, 2, 2, 5], [1, 0, 3, 1e-20]),
    ([1, 1 + 1e-12, 3, 3], [1, 1, 1, 1]), ([0, 0, 1e9, 1e12], [1e-3, 1, 1e3, 5]), ([0, 1, 2, 3], [1e-9, 1e9, 1, 1])])
def test_one_outer_product(values, z):
    values, z = np.array(values, float), np.array(z, float)
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))
    expected = basis @ (np.diag(values) + np.outer(z, z)) @ basis.T
    found, found_vectors = rank_one_update(values, basis.copy(), z.copy())
    scale = np.abs(expected).max() or 1
    assert np.all(np.diff(found) >= 0)
    assert np.abs(found_vectors.T @ found_vectors - np.eye(4)).max() < 1e-13
    assert np.abs(found_vectors @ np.diag(found) @ found_vectors.T - expected).max() < 1e-13 * scale


def test_combined_spectra_equal_one():
    """Rows in few directions, with repeats, dealt to three spectra."""
    random = np.random.default_rng(2)
    rows = np.floor(random.normal(size=(300, 5)) @ random.normal(size=(5, 12)) * 20)
    rows[100:140] = rows[0]
    parts = [Spectrum.empty(12) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[i % 7 % 3].add(row)
    whole = parts[0]
    whole.combine(parts[1])
    whole.combine(parts[2])
    centred = rows - rows.mean(axis=0)
    assert whole.n == 300 and np.allclose(whole.mean, rows.mean(axis=0))
    restored = whole.vectors @ np.diag(whole.values) @ whole.vectors.T
    assert np.abs(restored - centred.T @ centred).max() < 1e-11 * whole.values[-1]


def test_query_equals_dense_decomposition(spark, tmp_path):
    random = np.random.default_rng(3)
    good = random.normal(size=(400, 6)) * [3, 2, 1.5, 1, .5, .2]
    good[200:300] = good[7]
    bad = [None, [], [1.0, None, 1, 1, 1, 1], [1, 1, 1, 1, 1, float("nan")], [float("inf"), 1, 1, 1, 1, 1]]
    vectors(spark, [*enumerate(good.tolist()), *((1000 + i, v) for i, v in enumerate(bad)), (None, good[3].tolist())]
            ).repartition(20).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = embedding_components(spark, str(tmp_path)).collect()
    x = np.floor(good * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(rows) == 401 * 4 and {r.n for r in rows} == {n} and rows[0].identity_error < 1e-10
    for component in range(1, 5):
        mine = {r.vec_id: r for r in rows if r.component == component and r.vec_id is not None}
        expected = (x - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        found = np.array([mine[i].whitened for i in range(400)])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-9
        assert [mine[i].deviation for i in range(400)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert abs(mine[0].explained - values[-component] / values.sum()) < 1e-12


def test_few_or_no_directions(spark, tmp_path):
    line = vectors(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0])])
    found, model = whitened(line)
    values = {r.doc.vec_id: r.whitened for r in found.collect()}
    assert model.n == 2 and abs(abs(values[1][0]) - 1) < 1e-12 and np.isnan(values[1][1]) and values[2][0] == values[3][0]
    for name, rows in (("one", [(1, [0.5, 2.0])]), ("none", []), ("null", [(1, None)])):
        vectors(spark, rows).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        got = embedding_components(spark, str(tmp_path / name)).collect()
        assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in got] == (
            [(1, c, 1, 0, None, None) for c in (1, 2)] if name == "one" else [])
    assert fit_whitening(spark.createDataFrame([], "x array<long>")) is None
