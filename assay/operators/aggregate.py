"""Grouped and global aggregates with pandas-like null rules made explicit.

Null group keys are dropped by default (``dropna=True``), as grouping in the analyses did;
pass ``dropna=False`` to keep them as a group. Sums of only nulls are 0, not null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.operators.ranks import exact_quantiles, group_mode


def _keys(df: DataFrame, by: Sequence[str], dropna: bool) -> DataFrame:
    if dropna and by:
        cond = F.lit(True)
        for b in by:
            cond = cond & F.col(b).isNotNull()
        return df.filter(cond)
    return df


def group_count(df: DataFrame, by: Sequence[str], column: str, name: str = "count", dropna: bool = True) -> DataFrame:
    """Non-null values of ``column`` per group."""
    return _keys(df, by, dropna).groupBy(*by).agg(F.count(column).alias(name))


def group_distinct_count(df: DataFrame, by: Sequence[str], column: str, name: str = "distinct",
                         dropna: bool = True) -> DataFrame:
    return _keys(df, by, dropna).groupBy(*by).agg(F.count_distinct(column).alias(name))


_FUNCS = {
    "count": lambda c: F.count(c),
    "nunique": lambda c: F.count_distinct(c),
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "mean": lambda c: F.avg(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}


def group_agg(df: DataFrame, by: Sequence[str], named: Mapping[str, tuple[str, str]], dropna: bool = True) -> DataFrame:
    """Named aggregates ``{out: (column, func)}`` with func in count, nunique, sum, mean,
    min, max or median, in one grouped pass (medians join from one ranking pass)."""
    rows = _keys(df, by, dropna)
    plain = {k: v for k, v in named.items() if v[1] != "median"}
    medians = {k: v for k, v in named.items() if v[1] == "median"}
    out = rows.groupBy(*by).agg(*[_FUNCS[f](F.col(c)).alias(k) for k, (c, f) in plain.items()]) if plain else \
        rows.select(*by).distinct()
    from assay.operators.common import join_null_safe
    for k, (c, _) in medians.items():
        out = join_null_safe(out, exact_quantiles(rows, c, [0.5], by, names=[k]).drop("n"), list(by), "left")
    return out.select(*by, *named.keys())


def group_mean(df: DataFrame, by: Sequence[str], column: str, name: str = "mean", dropna: bool = True) -> DataFrame:
    """Group mean; a rate when the column is a 0/1 flag."""
    return _keys(df, by, dropna).groupBy(*by).agg(F.avg(column).alias(name))


def group_median(df: DataFrame, by: Sequence[str], column: str, name: str = "median", dropna: bool = True) -> DataFrame:
    return exact_quantiles(_keys(df, by, dropna), column, [0.5], by, names=[name]).drop("n")


def group_most_frequent(df: DataFrame, by: Sequence[str], column: str, name: str = "mode",
                        dropna: bool = True) -> DataFrame:
    """Most frequent value per group, smallest on a tie."""
    return group_mode(_keys(df, by, dropna), column, by, name)


def global_agg(df: DataFrame, named: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Whole-table named aggregates (count, nunique, sum, mean, min, max) as one row."""
    return df.agg(*[_FUNCS[f](F.col(c)).alias(k) for k, (c, f) in named.items()])


def agg_having(df: DataFrame, by: Sequence[str], aggs: Sequence[Column], having: Column) -> DataFrame:
    """Aggregate per group, then keep groups meeting ``having``."""
    return df.groupBy(*by).agg(*aggs).filter(having)


def pivot(df: DataFrame, index: Sequence[str], columns: str, values: str, levels: Sequence, agg: str = "mean",
          fill=None) -> DataFrame:
    """Long to wide with explicit ``levels`` (no extra pass to discover them), optional fill."""
    funcs = {"mean": F.avg, "sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
    out = df.groupBy(*index).pivot(columns, list(levels)).agg(funcs[agg](values))
    return out.fillna(fill) if fill is not None else out


def crosstab(df: DataFrame, row: str, col: str, levels: Sequence, normalize: bool = False) -> DataFrame:
    """Counts per (row, column level), 0 when absent; with ``normalize`` each row sums to 1."""
    counts = df.groupBy(row).agg(*[F.count_if(F.col(col) == F.lit(v)).alias(str(v)) for v in levels])
    if not normalize:
        return counts
    total = None
    for v in levels:
        total = F.col(f"`{v}`") if total is None else total + F.col(f"`{v}`")
    return counts.select(row, *[(F.col(f"`{v}`") / total).alias(str(v)) for v in levels])


def reaggregate(df: DataFrame, inner_by: Sequence[str], inner: Column, outer_by: Sequence[str],
                outer: Sequence[Column]) -> DataFrame:
    """An aggregate of an aggregate, such as the mean over days of daily distinct users.

    ``inner`` must be aliased; ``outer`` aggregates refer to that alias.
    """
    return df.groupBy(*inner_by).agg(inner).groupBy(*outer_by).agg(*outer)
