"""Join helpers used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Groups whose values are broadcast at most: a few hundred kilobytes.
BROADCAST_GROUPS = 10_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (group keys may be null).

    The result keeps one copy of each key column, taken from the left side.
    """
    keys = list(keys)
    if not keys:
        # Without keys the right side is a whole-table aggregate of exactly one row.
        return attach_global(left, right)
    tag = "__r_"
    renamed = right.select(*[F.col(f"`{c}`").alias(tag + c) if c in keys else F.col(f"`{c}`")
                             for c in right.columns])
    cond = None
    for k in keys:
        part = F.col(f"`{k}`").eqNullSafe(F.col(f"`{tag}{k}`"))
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    return joined.drop(*[tag + k for k in keys])


def held_groups(per_group: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A table of one row per ``keys`` group, ready to be joined to the rows it came from.

    It is computed once. Up to ``BROADCAST_GROUPS`` rows it becomes constants that are sent to
    every task, so the large table is not shuffled on a key with a handful of values; a larger
    one is returned as it is and joined by a shuffle. Without keys there is nothing to join.
    """
    if not keys:
        return per_group
    rows = per_group.limit(BROADCAST_GROUPS + 1).collect()
    if len(rows) > BROADCAST_GROUPS:
        return per_group
    return F.broadcast(per_group.sparkSession.createDataFrame(rows, per_group.schema))


def attach_global(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row table (a whole-table aggregate) on every row.

    Each column becomes an uncorrelated scalar subquery, so no join is planned: Spark merges
    the subqueries over the same aggregate into one, runs it once and reads its values as
    constants. A second row in ``one_row`` is an error rather than a silent row multiplier;
    no row gives nulls.
    """
    return df.withColumns({c: one_row.select(F.col(f"`{c}`")).scalar() for c in one_row.columns})
