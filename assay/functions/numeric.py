"""Numeric helpers: finiteness, guarded ratios, percent change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(x: Column) -> Column:
    """Not null, not NaN and not infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(INF))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or either side is null."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def pct_change(base: Column, target: Column) -> Column:
    """(target - base) / base * 100, null when the base is 0 or null."""
    return F.when((base == 0) | base.isNull(), F.lit(None).cast("double")).otherwise(
        (target.cast("double") - base.cast("double")) / base.cast("double") * F.lit(100.0))
