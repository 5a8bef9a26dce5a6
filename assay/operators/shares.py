"""Shares of totals, shares within groups, and period-over-period change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay.functions.numeric import pct_change, ratio
from assay.operators.common import attach_global


def share_of_total(df: DataFrame, columns: Sequence[str], suffix: str = "_share",
                   names: Sequence[str] | None = None) -> DataFrame:
    """``c / sum(c)`` for each column, with totals from one global aggregate (null if 0)."""
    names = list(names) if names else [c + suffix for c in columns]
    totals = df.agg(*[F.sum(c).alias(f"__total_{i}") for i, c in enumerate(columns)])
    out = attach_global(df, totals)
    for i, (c, n) in enumerate(zip(columns, names)):
        out = out.withColumn(n, ratio(F.col(c), F.col(f"__total_{i}")))
    return out.drop(*[f"__total_{i}" for i in range(len(columns))])


def share_within_group(df: DataFrame, by: Sequence[str], column: str, name: str = "share") -> DataFrame:
    """``column / sum(column)`` inside each ``by`` group, for aggregated (one row per key) input."""
    w = Window.partitionBy(*by)
    return df.withColumn(name, ratio(F.col(column), F.sum(column).over(w)))


def period_change(df: DataFrame, key: Sequence[str], period: str, value: str, base, target,
                  base_name: str = "base", target_name: str = "target", change: str = "change_pct") -> DataFrame:
    """Per key, the value in the base and target periods and ``(target - base) / base * 100``."""
    out = df.groupBy(*key).agg(
        F.max(F.when(F.col(period) == F.lit(base), F.col(value))).alias(base_name),
        F.max(F.when(F.col(period) == F.lit(target), F.col(value))).alias(target_name))
    return out.withColumn(change, pct_change(F.col(base_name), F.col(target_name)))
