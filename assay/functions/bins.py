"""Half-open binning (``[lo, hi)``) with labels and ordinals, like ``pandas.cut(right=False)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _validate(edges: Sequence[float], labels: Sequence[str]) -> None:
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must increase strictly")


def cut_ordinal(value: Column, edges: Sequence[float]) -> Column:
    """1-based bin number of ``value`` in half-open bins; null outside ``[edges[0], edges[-1])``."""
    expr = None
    for i, (lo, hi) in enumerate(zip(edges, edges[1:]), start=1):
        cond = (value >= F.lit(lo)) & (value < F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def cut_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the half-open bin holding ``value``; null for null or out-of-range values."""
    _validate(edges, labels)
    expr = None
    for label, lo, hi in zip(labels, edges, edges[1:]):
        cond = (value >= F.lit(lo)) & (value < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin over ``[lo, hi]``: ``[lo, hi)`` bins, the last one closed.

    A constant range is widened by 0.5 on each side first, as NumPy's histogram does.
    """
    lo_w = F.when(lo == hi, lo - F.lit(0.5)).otherwise(lo)
    hi_w = F.when(lo == hi, hi + F.lit(0.5)).otherwise(hi)
    raw = F.floor((value - lo_w) / (hi_w - lo_w) * F.lit(bins)).cast("int") + F.lit(1)
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins))


def widened_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    return (F.when(lo == hi, lo - F.lit(0.5)).otherwise(lo),
            F.when(lo == hi, hi + F.lit(0.5)).otherwise(hi))
