"""Gapless row numbers within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 5_000


def number_rows(df: DataFrame, group: str, identity: list[Column], name: str) -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... within each value of ``group``.

    ``identity`` tells rows apart. Rows are dealt into slices by a hash of it and numbered
    within each slice, after the rows of the slices before; so no task sorts a whole group. The
    order is arbitrary but the same in every run. ``df`` should be cheap to read, since it is
    read three times. Rows that are equal in ``identity`` are numbered in any order.
    """
    slices = max(1, math.ceil(df.count() / SLICE_ROWS))
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*identity), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = (sliced.groupBy(group, "_slice").agg(F.count("*").alias("_rows"))
             .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    within = Window.partitionBy(group, "_slice").orderBy(*identity)
    return (sliced.join(bases, [group, "_slice"])
            .withColumn(name, F.col("_before") + F.row_number().over(within) - 1).drop("_slice", "_before"))
