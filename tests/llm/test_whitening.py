"""Whitening on small vectors the tests build, checked against dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from evcharge.llm import whitening


def vectors(spark, rows):
    """(id, x) with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, x, 1, "v") for i, x in rows], "id long, x array<long>, i long, k1 string")


def test_whitened_vectors_equal_dense_algebra(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 7)
    rng = np.random.default_rng(5)
    x = rng.integers(-50, 50, (90, 4)) @ np.diag([9, 4, 2, 1]) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(i, x[0].tolist()) for i in range(200, 260)] + [(3, x[3].tolist())]
    found = whitening.whiten_vectors(vectors(spark, rows), components=3).toPandas()
    assert len(found) == 3 * len(rows)
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    e, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for c in (1, 2, 3):
        part = found[found["component"] == c].sort_values("id")
        assert part["explained"].to_numpy() == pytest.approx(e[-c] / e.sum())
        sides = {}
        for i, w, deviation in zip(part["id"], part["whitened"], part["deviation"]):
            v = x[i] if i < 200 else x[0]
            true = (v - mean) @ axes[:, -c] / np.sqrt(e[-c])
            assert abs(w) == pytest.approx(abs(true), abs=1e-9)
            sides[np.sign(w * true)] = True
            assert deviation == ((n * v - fit.sum(axis=0)) ** 2).sum()
        assert len(sides) == 1  # an axis may point either way, but the same for all rows


def test_directions_without_variance_have_no_component(spark):
    rows = [(i, [i, 2 * i, 7]) for i in range(9)] + [(50, [5]), (51, []), (52, [5])]
    found = whitening.whiten_vectors(vectors(spark, rows)).toPandas()
    assert sorted(found["id"]) == list(range(9)) and set(found["component"]) == {1}
    assert found["explained"].to_numpy() == pytest.approx(1)
    assert whitening.whiten_vectors(vectors(spark, rows).limit(0)).count() == 0


def test_lengths_are_whitened_separately(spark):
    rows = [(i, [i]) for i in range(5)] + [(10 + i, [i * i, 3 - i]) for i in range(6)]
    found = whitening.whiten_vectors(vectors(spark, rows)).toPandas()
    assert {i: n for i, n in zip(found["id"], found["n"])} == {**{i: 5 for i in range(5)}, **{10 + i: 6 for i in range(6)}}
