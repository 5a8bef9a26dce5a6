"""Phi-K correlation for mixed numeric and categorical columns (Baak et al., 2020).

The distributed part is one pass: interval columns are cut into equal-width bins, every row
emits one (pair, x, y) cell per column pair (a fixed fan-out set by the number of columns),
and a single aggregate counts all contingency tables at once. From the counts, Pearson's chi2
per pair is again an aggregate. Only the last step, inverting chi2 to a correlation through
the bivariate-normal reference curve, runs in Python: on one row per column pair.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.operators.common import attach_global


def _erf(x: np.ndarray) -> np.ndarray:
    """Element-wise error function (the standard library's erf)."""
    return np.vectorize(math.erf, otypes=[float])(x)


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(x / math.sqrt(2.0)))


def _cell_probabilities(rho: float, r: int, k: int, steps: int = 48) -> np.ndarray:
    """P(X in x-cell i, Y in y-cell j) for a standard bivariate normal with correlation ``rho``,
    cells being an ``r x k`` equal grid on [-5, 5]^2 (mass outside the square is left out)."""
    xe, ye = np.linspace(-5.0, 5.0, r + 1), np.linspace(-5.0, 5.0, k + 1)
    if rho >= 1.0:
        lo = np.maximum.outer(xe[:-1], ye[:-1])
        hi = np.minimum.outer(xe[1:], ye[1:])
        return np.where(hi > lo, _norm_cdf(hi) - _norm_cdf(np.minimum(lo, hi)), 0.0)
    s = math.sqrt(1.0 - rho * rho)
    out = np.zeros((r, k))
    for i in range(r):
        # Simpson's rule over x inside cell i: P = int phi(x) [Phi((d - rho x)/s) - Phi((c - rho x)/s)] dx
        x = np.linspace(xe[i], xe[i + 1], 2 * steps + 1)
        wts = np.ones_like(x)
        wts[1:-1:2], wts[2:-1:2] = 4.0, 2.0
        wts *= (x[1] - x[0]) / 3.0
        phi = np.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)
        cdf = _norm_cdf((ye[None, :] - rho * x[:, None]) / s)
        band = cdf[:, 1:] - cdf[:, :-1]
        out[i] = (wts * phi) @ band
    return out


def _chi2_distance(p: np.ndarray) -> float:
    """Pearson chi2 of a probability table from the independence table of its marginals."""
    rows, cols = p.sum(axis=1), p.sum(axis=0)
    expected = np.outer(rows, cols)
    mask = expected > 0
    return float((((p - expected) ** 2)[mask] / expected[mask]).sum())


def phik_from_chi2(chi2: float, n: float, r: int, k: int, tol: float = 1e-4) -> float | None:
    """The rho in [0, 1] whose reference chi2 ``ped + (max - ped) B(rho) / B(1)`` equals ``chi2``."""
    if r < 2 or k < 2 or n <= 0 or chi2 is None or math.isnan(chi2):
        return None
    ped = float((r - 1) * (k - 1))
    top = n * min(r - 1, k - 1)
    if chi2 <= ped:
        return 0.0
    b1 = _chi2_distance(_cell_probabilities(1.0, r, k))
    if b1 <= 0:
        return None

    def expected(rho: float) -> float:
        return ped + (top - ped) * _chi2_distance(_cell_probabilities(rho, r, k)) / b1

    if chi2 >= expected(1.0 - 1e-9):
        return 1.0
    lo, hi = 0.0, 1.0
    while hi - lo > tol:
        mid = 0.5 * (lo + hi)
        if expected(mid) < chi2:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _invert(pdf: pd.DataFrame) -> pd.DataFrame:
    values = []
    for chi2, n, r, k, constant in zip(pdf["chi2"], pdf["n"], pdf["r"], pdf["k"], pdf["constant"]):
        values.append(None if constant else phik_from_chi2(float(chi2), float(n), int(r), int(k)))
    return pdf.assign(phik=pd.array(values, dtype="Float64"))[["col_a", "col_b", "phik"]]


def pair_chi2(df: DataFrame, columns: Sequence[str], interval_cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Per unordered column pair: rows ``n``, occupied bins ``r`` and ``k``, Pearson ``chi2``.

    Interval columns are cut into ``bins`` equal-width bins over their range; the others are
    categories. Rows null in either column of a pair are dropped for that pair. ``constant``
    marks a pair where either side has fewer than two occupied bins.
    """
    cols = sorted(columns)
    interval = set(interval_cols)
    ranges = df.agg(*[F.min(c).cast("double").alias(f"__lo_{i}") for i, c in enumerate(cols) if c in interval],
                    *[F.max(c).cast("double").alias(f"__hi_{i}") for i, c in enumerate(cols) if c in interval]) \
        if interval else None
    base = attach_global(df.select(*cols), ranges) if ranges is not None else df.select(*cols)
    coded = []
    for i, c in enumerate(cols):
        if c in interval:
            lo, hi = F.col(f"__lo_{i}"), F.col(f"__hi_{i}")
            width = (hi - lo) / F.lit(float(bins))
            code = F.least(F.floor((F.col(c).cast("double") - lo) / width), F.lit(bins - 1)).cast("long").cast("string")
            code = F.when(hi == lo, F.lit("0")).otherwise(code)
            coded.append(F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")), code).alias(c))
        else:
            coded.append(F.col(c).cast("string").alias(c))
    binned = base.select(*coded)
    pairs = list(itertools.combinations(cols, 2))
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                         F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs]))
    long = binned.select(cells.alias("__c")).select("__c.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    counts = long.groupBy("col_a", "col_b", "x", "y").agg(F.count(F.lit(1)).alias("o"))
    rows = counts.groupBy("col_a", "col_b", "x").agg(F.sum("o").alias("row_n"))
    colt = counts.groupBy("col_a", "col_b", "y").agg(F.sum("o").alias("col_n"))
    with_m = counts.join(rows, ["col_a", "col_b", "x"]).join(colt, ["col_a", "col_b", "y"])
    per_pair = with_m.groupBy("col_a", "col_b").agg(
        F.sum("o").alias("n"), F.count_distinct("x").alias("r"), F.count_distinct("y").alias("k"),
        F.sum(F.col("o").cast("double") * F.col("o") / (F.col("row_n").cast("double") * F.col("col_n"))).alias("__s"))
    per_pair = (per_pair.withColumn("chi2", F.col("n").cast("double") * (F.col("__s") - F.lit(1.0)))
                        .withColumn("constant", (F.col("r") < 2) | (F.col("k") < 2)))
    all_pairs = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    full = all_pairs.join(per_pair, ["col_a", "col_b"], "left").fillna(
        {"constant": True, "n": 0, "r": 0, "k": 0, "chi2": 0.0})
    return full.select("col_a", "col_b", "chi2", "n", "r", "k", "constant")


def phik_matrix(df: DataFrame, columns: Sequence[str], interval_cols: Sequence[str], bins: int = 10) -> DataFrame:
    """phi-K for every unordered pair of ``columns`` (``col_a`` sorting before ``col_b``).

    A column with one value (or a pair with no complete rows) gives null.
    """
    chi2 = pair_chi2(df, columns, interval_cols, bins)
    return chi2.groupBy("col_a", "col_b").applyInPandas(_invert, "col_a string, col_b string, phik double")
