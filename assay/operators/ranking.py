"""Ordered outputs: positions, top-k, top-k with a remainder row, fixed-level order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def level_order(column: Column, levels: Sequence[str]) -> Column:
    """1-based position of the value in ``levels`` (0 when absent), for sorting by fixed levels."""
    return F.array_position(F.array(*[F.lit(v) for v in levels]), column)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small aggregated table 1..n in ``order`` (which should be total)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position (a take-ordered, no full sort)."""
    top = df.orderBy(*order).limit(k)
    return with_position(top, order, name)


def top_k_with_other(df: DataFrame, label: str, value: str, k: int, other_label: str = "other",
                     tiebreak: Sequence[Column] | None = None, name: str = "position") -> DataFrame:
    """Top ``k`` rows by ``value`` plus one remainder row (position k + 1) summing the rest.

    ``df`` has one row per label. The top rows come from a take-ordered (each partition keeps
    its own best ``k``), so no window or sort runs over every label; the remainder is an
    anti-join against those ``k`` rows (a broadcast of at most ``k`` rows) and one aggregate.
    The remainder row exists only when there are more than ``k`` labels.
    """
    order = [F.col(value).desc_nulls_last(), *(tiebreak or [F.col(label).asc()])]
    rows = df.select(label, value)
    top = top_k(rows, order, k, name)
    taken = F.broadcast(top.select(F.col(label).alias("__label")))
    rest = (rows.join(taken, F.col(label).eqNullSafe(F.col("__label")), "left_anti")
                .agg(F.sum(value).alias(value), F.count(F.lit(1)).alias("__n"))
                .filter(F.col("__n") > 0)
                .select(F.lit(k + 1).alias(name), F.lit(other_label).alias(label), F.col(value)))
    return top.select(name, label, value).unionByName(rest)


def sort_rows(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True,
              name: str = "position") -> DataFrame:
    """Sorted rows of a report with an explicit position column (nulls last)."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, asc)]
    return with_position(df, order, name)


def sort_by_levels(df: DataFrame, column: str, levels: Sequence[str], name: str = "position") -> DataFrame:
    """Rows in the order of fixed levels (Monday to Sunday), unknown values last."""
    lvl = level_order(F.col(column), levels)
    return with_position(df, [F.when(lvl == 0, F.lit(len(levels) + 1)).otherwise(lvl), F.col(column)], name)


def top_entity_rows(df: DataFrame, entity: str, item: str) -> DataFrame:
    """All rows of the entity with the most distinct items; the smallest entity wins a tie."""
    per = df.groupBy(entity).agg(F.count_distinct(item).alias("__n"))
    top = per.agg(F.min_by(entity, F.struct(-F.col("__n"), F.col(entity))).alias(entity))
    return df.join(F.broadcast(top), entity, "left_semi")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a take-ordered, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
