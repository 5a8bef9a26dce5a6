"""Set operations on tables and key sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(tables: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Stack tables by column name, duplicates kept."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=allow_missing)
    return out


def intersect_keys(left: DataFrame, right: DataFrame, left_on: str, right_on: str, name: str = "key") -> DataFrame:
    """Distinct non-null keys present on both sides."""
    a = left.select(F.col(left_on).alias(name)).filter(F.col(name).isNotNull())
    b = right.select(F.col(right_on).alias(name)).filter(F.col(name).isNotNull())
    return a.intersect(b)


def exclude_overlap(df: DataFrame, unit: str, group: str) -> DataFrame:
    """Drop every row of a unit seen in more than one (non-null) group."""
    multi = (df.filter(F.col(group).isNotNull()).groupBy(unit)
               .agg(F.count_distinct(group).alias("__g")).filter(F.col("__g") > 1).select(unit))
    return df.join(multi, unit, "left_anti")
