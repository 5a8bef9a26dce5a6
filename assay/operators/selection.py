"""Exact selection by counting: values at given places of a sorted order, without sorting.

Each pass cuts the range that still holds the wanted value into equal parts, sums the weights per
part and goes on in the part where the running sum reaches the place. Only sums are shuffled, so
a group of any size costs a few scans and no task holds its values.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4_096
# With more groups than this, their ranges are joined by a shuffle instead of being broadcast.
BROADCAST_GROUPS = 100_000


class Place(NamedTuple):
    """The value found, the weight of all smaller ones, and the weight and rows of those equal to it."""

    value: float
    before: int
    weight: int
    rows: int


def select_places(df: DataFrame, group: str, value: str, weight: str, places: Mapping) -> dict:
    """For each group in ``places``, the smallest value at which the running weight exceeds the place.

    ``value`` is a finite double and ``weight`` a whole number, 0 or more; rows with a null value
    don't count. Groups, null among them, map to a ``Place``; one whose whole weight does not
    exceed its place is left out. ``df`` is read once per pass, so it should be cheap to read.
    """
    kind = df.schema[group].dataType.simpleString()
    rows = df.where(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).alias("v"), F.col(weight).alias("w"))
    going = {r["g"]: (r["low"], r["high"], 0) for r in rows.groupBy("g").agg(F.min("v").alias("low"), F.max("v").alias("high")).collect() if r["g"] in places}
    found = {}
    while going:
        ranges = df.sparkSession.createDataFrame([(g, *now, float(places[g])) for g, now in going.items()],
                                                 f"of {kind}, low double, high double, before long, place double")
        part = F.when(F.col("high") > F.col("low"), F.least(F.floor((F.col("v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2) * PARTS), F.lit(PARTS - 1))).otherwise(0)
        sums = (rows.join(F.broadcast(ranges) if len(going) <= BROADCAST_GROUPS else ranges, F.col("g").eqNullSafe(F.col("of")))
                .where(F.col("v").between(F.col("low"), F.col("high"))).groupBy("g", "before", "place", part.alias("part"))
                .agg(F.sum("w").alias("w"), F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")))
        until = F.sum("w").over(Window.partitionBy("g").orderBy("part"))
        reached = sums.withColumn("until", F.col("before") + until).where((F.col("until") > F.col("place")) & (F.col("until") - F.col("w") <= F.col("place")))
        going = {}
        for r in reached.collect():
            before = r["until"] - r["w"]
            if r["low"] == r["high"]:
                found[r["g"]] = Place(r["low"], before, r["w"], r["n"])
            else:
                going[r["g"]] = (r["low"], r["high"], before)
    return found
