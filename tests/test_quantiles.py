"""Exact quantiles from a sketch-bounded bracket equal numpy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest

from evcharge.operators.quantiles import exact_quantile


@pytest.mark.parametrize("n,p,accuracy", [
    (1, 0.99, 1_000_000), (2, 0.5, 1_000_000), (7, 0.33, 1_000_000), (20_000, 0.99, 100), (20_000, 0.33, 100),
    (20_000, 0.0, 100), (20_000, 1.0, 100), (5_000, 0.66, 1_000_000),
])
def test_exact_quantile_matches_numpy(spark, n, p, accuracy):
    rng = np.random.default_rng(n)
    # Made-up values with many ties (rounded) and a long tail.
    vals = np.round(rng.exponential(10.0, n), 1)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double")
    got = df.select(exact_quantile(df, "x", p, accuracy).alias("q")).first().q
    assert got == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_exact_quantile_empty(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(exact_quantile(df, "x", 0.5).alias("q")).first().q is None


def test_ties_travel_as_one_row(spark):
    # Made-up counts, nine tenths of them equal.
    vals = [1.0] * 9000 + [float(i) for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for p in (0.33, 0.66, 0.95):
        got = df.select(exact_quantile(df, "x", p).alias("q")).first().q
        assert got == pytest.approx(float(np.quantile(vals, p)))
