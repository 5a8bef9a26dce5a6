"""Distribution summaries as tables: histograms, box-plot numbers, kernel density, describe.

Each chart-shaped question is answered by the numbers behind the chart, computed where the data is:
min/max and quantiles per group are small aggregates joined back to the rows, and binning
and density are aggregates over bin or grid indices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions.bins import equal_width_bin, widened_range
from assay.functions.numeric import ratio
from assay.operators.common import attach_global, held_groups, join_null_safe
from assay.operators.ranks import exact_quantiles

# Terms of the series that stands for the values of one cell in a kernel density.
KDE_TERMS = 17
DESCRIBE_COLUMNS = ["count", "mean", "std", "min", "p25", "median", "p75", "max"]


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Counts in ``bins`` equal-width bins over each group's own ``[min, max]``.

    Bins are ``[lo, hi)`` except the last, which is closed; a constant range is widened by
    0.5 on each side. Every bin 1..bins of a group is present, empty ones with count 0.
    Rows with a null value are ignored.
    """
    by = list(by)
    rows = df.filter(F.col(value).isNotNull())
    # Without groups the aggregate still yields one (all-null) row on empty input; drop it so
    # an empty input has no bins, as an empty group has none.
    ranges = rows.groupBy(*_cols(by)).agg(F.min(value).cast("double").alias("__min"),
                                          F.max(value).cast("double").alias("__max")).filter(F.col("__min").isNotNull())
    ranges = held_groups(ranges, by)
    binned = join_null_safe(rows.select(*_cols(by), F.col(value)), ranges, by).withColumn(
        "bin", equal_width_bin(F.col(value).cast("double"), F.col("__min"), F.col("__max"), bins))
    counts = binned.groupBy(*_cols(by), "bin").agg(F.count(F.lit(1)).alias("count"))
    lo, hi = widened_range(F.col("__min"), F.col("__max"))
    width = (hi - lo) / F.lit(float(bins))
    grid = (ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
                  .withColumn("lo", lo + (F.col("bin") - 1).cast("double") * width)
                  .withColumn("hi", F.when(F.col("bin") == bins, hi)
                              .otherwise(lo + F.col("bin").cast("double") * width)))
    out = join_null_safe(grid, counts, by + ["bin"], "left")
    return out.select(*_cols(by), F.col("bin").cast("int").alias("bin"), "lo", "hi",
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def whole_number_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """``histogram`` of a column of whole numbers, with exact bin edges.

    Bins are found in whole-number arithmetic, so a value that equals an edge is always in the
    bin above it. Empty input has no bins.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(F.col(value).cast("long").alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    ends = counts.agg(F.min("__v").alias("__min"), F.max("__v").alias("__max"))
    place = F.expr(f"(__v - __min) * {bins} div nullif(__max - __min, 0) + 1")
    placed = attach_global(counts, ends).select(
        F.least(F.coalesce(place, F.lit(bins // 2 + 1)), F.lit(bins)).alias("bin"), "__n")
    lo, hi = widened_range(F.col("__min").cast("double"), F.col("__max").cast("double"))
    width = (hi - lo) / F.lit(float(bins))
    grid = (ends.filter(F.col("__min").isNotNull()).withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lo"), F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("hi")))
    return (grid.join(placed.groupBy("bin").agg(F.sum("__n").alias("count")), "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"), "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def histogram_by(df: DataFrame, value: str, by: Sequence[str], bins: int) -> DataFrame:
    """Per-group histograms on each group's own range, with ``probability`` = count / group rows."""
    from pyspark.sql import Window

    h = histogram(df, value, bins, by)
    w = Window.partitionBy(*_cols(by))
    return h.withColumn("probability", ratio(F.col("count"), F.sum("count").over(w)))


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std (null below two values), min, p25, median, p75, max per group."""
    by = list(by)
    v = F.col(value).cast("double")
    basic = df.filter(F.col(value).isNotNull()).groupBy(*_cols(by)).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    qs = exact_quantiles(df, value, [0.25, 0.5, 0.75], by, names=["p25", "median", "p75"]).drop("n")
    out = join_null_safe(basic, qs, by, "left")
    return out.select(*_cols(by), *DESCRIBE_COLUMNS)


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), whisker: float = 1.5) -> DataFrame:
    """Quartiles, Tukey fences, whiskers (most extreme observations inside the fences) and outliers."""
    by = list(by)
    rows = df.filter(F.col(value).isNotNull())
    q = held_groups(exact_quantiles(rows, value, [0.25, 0.5, 0.75], by, names=["q1", "median", "q3"]), by)
    iqr = F.col("q3") - F.col("q1")
    q = (q.withColumn("iqr", iqr)
          .withColumn("lower_fence", F.col("q1") - F.lit(whisker) * F.col("iqr"))
          .withColumn("upper_fence", F.col("q3") + F.lit(whisker) * F.col("iqr")))
    v = F.col(value).cast("double")
    joined = join_null_safe(rows.select(*_cols(by), F.col(value)), q.select(*_cols(by), "lower_fence", "upper_fence"), by)
    tails = joined.groupBy(*_cols(by)).agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("lower_fence")) | (v > F.col("upper_fence")), 1)).alias("outliers"))
    out = join_null_safe(q, tails, by)
    return out.select(*_cols(by), "n", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                      "lower_whisker", "upper_whisker", "outliers")


def outlier_fences(df: DataFrame, value: str, by: Sequence[str] = (), whisker: float = 1.5) -> DataFrame:
    """Tukey fences and the share of values at or below each fence (the percentile it falls on)."""
    by = list(by)
    rows = df.filter(F.col(value).isNotNull())
    q = held_groups(exact_quantiles(rows, value, [0.25, 0.75], by, names=["q1", "q3"]), by)
    q = (q.withColumn("lower_fence", F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1")))
          .withColumn("upper_fence", F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))))
    v = F.col(value).cast("double")
    joined = join_null_safe(rows.select(*_cols(by), F.col(value)), q.select(*_cols(by), "lower_fence", "upper_fence"), by)
    pct = joined.groupBy(*_cols(by)).agg(
        F.avg((v <= F.col("lower_fence")).cast("double")).alias("lower_pct"),
        F.avg((v <= F.col("upper_fence")).cast("double")).alias("upper_pct"))
    out = join_null_safe(q, pct, by)
    return out.select(*_cols(by), "n", "q1", "q3", "lower_fence", "upper_fence", "lower_pct", "upper_pct")


def _hermite_sum(weights: Sequence[Column], x: Column) -> Column:
    """The sum of ``weights[k] * He_k(x)`` over Hermite polynomials, by Clenshaw's recurrence."""
    steps = F.array(*[F.struct(w.alias("w"), F.lit(k + 1.0).alias("k")) for k, w in reversed(list(enumerate(weights)))])
    zero = F.struct(F.lit(0.0).alias("now"), F.lit(0.0).alias("last"))
    return F.aggregate(steps, zero, lambda s, e: F.struct((e["w"] + x * s["now"] - e["k"] * s["last"]).alias("now"), s["now"].alias("last")),
                       lambda s: s["now"])


def kde(df: DataFrame, value: str, by: Sequence[str] = (), points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max of each group.

    Bandwidth is Scott's rule, ``std * n^(-1/5)``. Null density when a group has fewer than two
    values or no spread.

    The range is cut into cells one bandwidth wide, and each cell keeps the sums of the first
    ``KDE_TERMS`` powers of its values' distances from its centre (a fast Gauss transform). Only these
    sums are shuffled and meet the grid, however many values there are. What the series leaves out
    is below 1e-12 of a kernel's peak for each value.
    """
    by = list(by)
    v = F.col(value).cast("double")
    rows = df.filter(F.col(value).isNotNull())
    params = rows.groupBy(*_cols(by)).agg(
        F.count(v).alias("__n"), F.stddev_samp(v).alias("__sd"), F.min(v).alias("__min"), F.max(v).alias("__max"))
    params = held_groups(params, by)
    params = params.withColumn("__h", F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
    spread = (F.col("__n") >= 2) & (F.col("__min") < F.col("__max"))
    ranges = params.filter(spread).select(*_cols(by), "__min", "__max", "__h")
    place = (F.col("__v") - F.col("__min")) / F.col("__h")
    placed = (join_null_safe(rows.select(*_cols(by), v.alias("__v")), ranges, by)
              .withColumn("__cell", F.floor(place)).withColumn("__t", place - F.col("__cell") - 0.5))
    powers = [F.sum(F.pow("__t", F.lit(float(k))) / math.factorial(k)).alias(f"__m{k}") for k in range(KDE_TERMS)]
    cells = placed.groupBy(*_cols(by), "__cell").agg(*powers)
    step = F.when(F.lit(points) > 1, (F.col("__max") - F.col("__min")) / F.lit(float(points - 1))).otherwise(F.lit(0.0))
    distance = F.col("i") * step / F.col("__h") - F.col("__cell") - 0.5
    met = join_null_safe(cells, ranges, by).withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn("__d", distance)
    kernel = F.exp(F.col("__d") * F.col("__d") * -0.5) * _hermite_sum([F.col(f"__m{k}") for k in range(KDE_TERMS)], F.col("__d"))
    sums = met.groupBy(*_cols(by), "i").agg(F.sum(kernel).alias("__s"))
    grid = params.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn(
        "x", F.col("__min") + F.col("i").cast("double") * step)
    out = join_null_safe(grid, sums, by + ["i"], "left")
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi)) / (F.col("__n").cast("double") * F.col("__h"))
    return out.select(*_cols(by), F.col("i").cast("int").alias("i"), "x",
                      F.when(spread, norm * F.coalesce(F.col("__s"), F.lit(0.0))).alias("density"))
