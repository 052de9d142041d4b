"""Approximate quantile jobs stay within their rank-error bounds and keep the exact rows that follow."""

from __future__ import annotations

import os

import numpy as np
import pytest

from evcharge.plans import congestion


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_labels_within_bounds(spark, folder):
    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    rows = congestion.approx_congestion_labels_job(spark, d).toPandas()
    n = rows.n_sessions.to_numpy(dtype=float)
    q33, q66 = rows.q33.iloc[0], rows.q66.iloc[0]
    assert rows.q33.nunique() == 1 and rows.q66.nunique() == 1
    assert np.quantile(n, 0.32) <= q33 <= np.quantile(n, 0.34)
    assert np.quantile(n, 0.65) <= q66 <= np.quantile(n, 0.67)
    want = np.where(n <= q33, 0, np.where(n <= q66, 1, 2))
    assert (rows.label.to_numpy() == want).all()
    exact = congestion.congestion_labels_job(spark, d).count()
    assert len(rows) == exact
