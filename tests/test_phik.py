"""phi-K recovers the correlation of generated bivariate-normal data and handles constants."""

from __future__ import annotations

import numpy as np
import pytest

from assay.operators.phik import phik_from_chi2, phik_matrix


@pytest.mark.parametrize("rho", [0.0, 0.3, 0.7])
def test_recovers_known_correlation(spark, rho):
    rng = np.random.default_rng(5)
    n = 40000
    x = rng.standard_normal(n)
    y = rho * x + np.sqrt(1 - rho * rho) * rng.standard_normal(n)
    cats = np.where(y > 0.5, "hi", np.where(y < -0.5, "lo", "mid"))
    df = spark.createDataFrame([(float(a), float(b), str(c), "k") for a, b, c in zip(x, y, cats)],
                               "x double, y double, c string, k string")
    got = {(r.col_a, r.col_b): r.phik for r in phik_matrix(df, ["x", "y", "c", "k"], ["x", "y"]).collect()}
    assert got[("x", "y")] == pytest.approx(rho, abs=0.02)
    assert got[("c", "k")] is None and got[("k", "x")] is None
    assert got[("c", "y")] > 0.5


def test_below_pedestal_is_zero():
    assert phik_from_chi2(3.0, 1000, 3, 3) == 0.0
    assert phik_from_chi2(10.0, 1000, 1, 3) is None
