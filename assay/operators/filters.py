"""Row filters: segments, compound predicates, periods, and quantile trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions.numeric import is_finite
from assay.operators.common import attach_global, held_groups, join_null_safe
from assay.operators.ranks import exact_quantiles


def filter_segment(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.filter(F.col(column).isin(*values))


def filter_compound(df: DataFrame, all_of: Sequence[Column] = (), any_of: Sequence[Column] = ()) -> DataFrame:
    """Keep rows meeting every ``all_of`` predicate and at least one ``any_of`` predicate."""
    cond = F.lit(True)
    for c in all_of:
        cond = cond & c
    if any_of:
        alt = F.lit(False)
        for c in any_of:
            alt = alt | c
        cond = cond & alt
    return df.filter(cond)


def filter_period(df: DataFrame, column: str, start, end, closed: str = "left") -> DataFrame:
    """Rows with ``start <= column < end`` (``closed='left'``) or ``start <= column <= end`` ('both')."""
    c = F.col(column)
    if closed == "left":
        return df.filter((c >= F.lit(start)) & (c < F.lit(end)))
    if closed == "both":
        return df.filter(c.between(F.lit(start), F.lit(end)))
    raise ValueError("closed is 'left' or 'both'")


def drop_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null, NaN or infinite."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_finite(F.col(c))
    return df.filter(cond)


def trim_quantile(df: DataFrame, column: str, q: float = 0.99, name: str = "cutoff") -> DataFrame:
    """Keep rows at or below the whole table's ``q`` quantile (exact, interpolated)."""
    cut = exact_quantiles(df, column, [q], names=[name]).drop("n")
    return attach_global(df, cut).filter(F.col(column) <= F.col(name))


def trim_quantile_by_segment(df: DataFrame, column: str, by: Sequence[str], q: float = 0.99,
                             segments: Sequence | None = None, name: str = "cutoff") -> DataFrame:
    """Trim each segment at its own ``q`` quantile; rows of segments not named pass through.

    ``segments=None`` trims every segment. The cutoff is carried on each row as ``name``
    (null for rows passed through untrimmed).
    """
    by = list(by)
    scope = df if segments is None else df.filter(F.col(by[0]).isin(*segments))
    cuts = exact_quantiles(scope, column, [q], by=by, names=[name]).drop("n")
    cuts = held_groups(cuts, by)
    joined = join_null_safe(df, cuts, by, "left")
    keep = F.col(column) <= F.col(name)
    if segments is not None:
        keep = keep | F.col(name).isNull()
    return joined.filter(keep)
