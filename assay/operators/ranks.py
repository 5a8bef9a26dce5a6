"""Order statistics without putting a large group into one task.

A window partitioned by a group key sends the whole group to one task, and Spark's exact
``percentile`` keeps every distinct value of a group in one aggregation buffer. Both break
when one key holds a large share of the rows. The operators here instead

1. pre-aggregate to one row per (group, value) with a count (map-side combine),
2. cut the value range at approximate quantiles into slices of a bounded share of the rows,
3. take running sums inside each (group, slice), and
4. add per-slice offsets from a small table with one row per (group, slice).

The cuts are computed once and become constants of the plan, so every evaluation, also one
after a lost executor, assigns the same slices. The number of slices follows the number of
rows; a table that fits one slice has no offsets to add. On top of this: ranks and mid-ranks
(Mann-Whitney), exact interpolated quantiles, row positions and previous-row values (sequence
numbers, gaps between orders) per entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.operators.common import BROADCAST_GROUPS, join_null_safe

_PART = "__slice"

# Rows that one slice is meant to hold, and the most slices there are: beyond that slices grow,
# and their sorts spill.
SLICE_ROWS = 2_000_000
MAX_SLICES = 256

# A sketch places a quantile within one part in this many of a group's rows. Values are kept within
# four such parts on either side, which also holds the next rows on groups of more rows than this.
SKETCH_ACCURACY = 10_000


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def _as_number(df: DataFrame, column: str) -> Column:
    """``column`` as a number in the same order (text has none and stays in one slice)."""
    c, kind = F.col(f"`{column}`"), df.schema[column].dataType.typeName()
    if kind == "string":
        return F.lit(0.0)
    if kind == "date":
        c = F.unix_date(c)
    elif kind.startswith("timestamp"):
        c = c.cast("timestamp")
    return c.cast("double")


def _slice_of(value: Column, cuts: Sequence[float], first: int = 0) -> Column:
    """How many ``cuts`` are at most ``value``, by a binary search; nulls are in slice 0."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(value >= cuts[middle], _slice_of(value, cuts[middle + 1:], first + middle + 1)).otherwise(
        _slice_of(value, cuts[:middle], first))


def _sliced(df: DataFrame, column: str, rows: int, slice_rows: int) -> tuple[DataFrame, int]:
    """Add each row's slice along ``column``; returns the number of slices too."""
    wanted = min(MAX_SLICES, -(-rows // slice_rows))
    cuts: list[float] = []
    if wanted > 1:
        shares = [i / wanted for i in range(1, wanted)]
        cuts = sorted(set(df.agg(F.percentile_approx(_as_number(df, column), shares, 10_000)).first()[0] or []))
    return df.withColumn(_PART, _slice_of(_as_number(df, column), cuts)), len(cuts) + 1


def running_counts(counts: DataFrame, by: Sequence[str], value: str, weight: str, rows: int,
                   slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``rows_before`` and ``group_rows`` to a table of distinct ``(by, value)`` keys.

    ``rows_before`` is the summed ``weight`` of the rows of the same ``by`` group with a smaller
    ``value``; ``group_rows`` is the group's total weight. ``rows`` is an upper bound on the
    table's rows and sets the number of slices.
    """
    by = list(by)
    keyed, slices = _sliced(counts, value, rows, slice_rows)
    inside = Window.partitionBy(*_cols(by), _PART).orderBy(F.col(f"`{value}`")).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("rows_before", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    if slices == 1:
        return local.withColumn("group_rows", F.sum(weight).over(Window.partitionBy(*_cols(by), _PART))).drop(_PART)
    along = Window.partitionBy(*_cols(by)).orderBy(_PART)
    offsets = (keyed.groupBy(*_cols(by), _PART).agg(F.sum(weight).alias("__slice_rows"))
               .withColumn("__offset", F.coalesce(
                   F.sum("__slice_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("group_rows", F.sum("__slice_rows").over(Window.partitionBy(*_cols(by))))
               .drop("__slice_rows"))
    return (join_null_safe(local, offsets, [_PART] + by)
            .withColumn("rows_before", F.col("rows_before") + F.col("__offset")).drop("__offset", _PART))


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per (by, non-null value) with its row count ``__w``."""
    return (df.filter(F.col(value).isNotNull())
              .groupBy(*_cols(list(by)), F.col(value))
              .agg(F.count(F.lit(1)).alias("__w")))


def _counts_near(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str]) -> tuple[DataFrame, int] | None:
    """``value_counts`` of the values near the quantiles ``qs`` only, and about how many rows it has.

    A sketch per group tells between which values each quantile lies. All rows between two such
    ranges are counted at the upper end of the range below them (at null below the first), so ranks
    stay exact; ``__own`` counts the rows that really have the value. None if there are too many groups
    to hold their ranges.
    """
    x, margin = F.col(f"`{value}`").cast("double"), 4 / SKETCH_ACCURACY
    shares = [share for q in qs for share in (q - margin, q + margin)]
    ends = F.percentile_approx(x, [min(max(s, 0.0), 1.0) for s in shares], SKETCH_ACCURACY)
    small = F.count(x) <= SKETCH_ACCURACY
    names = [f"__end{i}" for i in range(len(shares))]
    rows = df.filter(x.isNotNull())
    per_group = rows.groupBy(*_cols(by)).agg(F.count(x).alias("__n"), *[
        F.when(small | F.lit(not 0 < s < 1), F.max(x) if i % 2 else F.min(x)).otherwise(ends[i]).alias(names[i])
        for i, s in enumerate(shares)])
    held = per_group.limit(BROADCAST_GROUPS + 1).collect()
    if len(held) > BROADCAST_GROUPS:
        return None
    kept = sum(r["__n"] if r["__n"] <= SKETCH_ACCURACY else int(r["__n"] * 3 * margin * len(qs)) for r in held)
    if by:
        ranges = F.broadcast(df.sparkSession.createDataFrame(held, per_group.schema).drop("__n"))
        rows = join_null_safe(rows.select(*_cols(by), x.alias(value)), ranges, by)
    else:
        rows = rows.select(x.alias(value), *[F.lit(held[0][name]).cast("double").alias(name) for name in names])
    x = F.col(f"`{value}`")
    near = reduce(or_, [x.between(F.col(low), F.col(high)) for low, high in zip(names[::2], names[1::2])])
    below = F.greatest(F.lit(None).cast("double"), *[F.when(F.col(high) < x, F.col(high)) for high in names[1::2]])
    counts = (rows.select(*_cols(by), F.when(near, x).otherwise(below).alias(value), near.alias("__near"))
              .groupBy(*_cols(by), F.col(f"`{value}`")).agg(F.count(F.lit(1)).alias("__w"), F.count_if("__near").alias("__own")))
    return counts, kept


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics (pandas' default).

    Returns one row per ``by`` group with ``n`` (non-null values) and one column per quantile,
    named by ``names`` (default ``q_<q>``). Groups with no non-null value are absent. A table of
    more than ``slice_rows`` rows is read twice, and only values near the quantiles are shuffled.
    """
    by = list(by)
    names = list(names) if names else [f"q_{str(q).replace('.', '_')}" for q in qs]
    if len(names) != len(qs):
        raise ValueError("one name per quantile")
    if not all(0.0 <= q <= 1.0 for q in qs):
        raise ValueError("quantiles must lie in [0, 1]")
    rows = df.count()
    near = _counts_near(df, value, qs, by) if rows > slice_rows else None
    counts, rows = near or (value_counts(df, value, by).withColumn("__own", F.col("__w")), rows)
    ranked = running_counts(counts, by, value, "__w", rows, slice_rows)
    v = F.col(value).cast("double")
    before, w, n = F.col("rows_before"), F.col("__own"), F.col("group_rows")
    aggs: list[Column] = [F.first("group_rows").alias("n")]
    for i, q in enumerate(qs):
        pos = (n - F.lit(1)).cast("double") * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((before <= lo) & (lo < before + w), v)).alias(f"__lo{i}"))
        aggs.append(F.max(F.when((before <= hi) & (hi < before + w), v)).alias(f"__hi{i}"))
    picked = ranked.groupBy(*_cols(by)).agg(*aggs)
    out = [*_cols(by), F.col("n")]
    for i, (q, name) in enumerate(zip(qs, names)):
        pos = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(q))
        frac = pos - F.floor(pos)
        lost = F.raise_error(F.lit(f"{value}: quantile {q} lies outside its range")).cast("double")
        lo_v, hi_v = (F.when(F.col(end).isNotNull() | F.col("n").isNull(), F.col(end)).otherwise(lost) for end in (f"__lo{i}", f"__hi{i}"))
        out.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return picked.select(*out)


def stacked_quantiles(df: DataFrame, columns: Sequence[str], q: float, by: Sequence[str] = (),
                      names: Sequence[str] | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One exact quantile of several columns per group in a single ranking pass.

    The columns are stacked into (column, value) rows and ranked per (group, column), so
    three medians cost one pass instead of three. Returns one row per group with one
    column per input column (null when the column has no values in the group).
    """
    by, columns = list(by), list(columns)
    names = list(names) if names else columns
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("__metric"), F.col(f"`{c}`").cast("double").alias("__x"))
                                for c in columns]))
    long = df.select(*_cols(by), stack.alias("__s")).select(*_cols(by), "__s.__metric", "__s.__x")
    q_long = exact_quantiles(long, "__x", [q], by + ["__metric"], names=["__q"], slice_rows=slice_rows)
    wide = q_long.groupBy(*_cols(by)).agg(
        *[F.max(F.when(F.col("__metric") == c, F.col("__q"))).alias(n) for c, n in zip(columns, names)])
    return wide


def group_mode(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "mode") -> DataFrame:
    """Most frequent non-null value per group; the smallest value wins a tie."""
    by = list(by)
    counts = value_counts(df, value, by)
    return counts.groupBy(*_cols(by)).agg(
        F.min_by(F.col(value), F.struct(-F.col("__w"), F.col(value))).alias(name))


def positions(df: DataFrame, by: Sequence[str], order: Sequence[str], carry: Sequence[str] = (),
              name: str = "position", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Number rows 1, 2, ... within each ``by`` group in ``order`` and carry previous-row values.

    ``order`` must be unique within a group (add an id as the last key). For each column
    ``c`` in ``carry`` a column ``prev_<c>`` holds the value on the previous row of the group,
    null on the group's first row. Groups spread over slices of the first ``order`` column.
    """
    by, order, carry = list(by), list(order), list(carry)
    keyed, slices = _sliced(df, order[0], df.count(), slice_rows)
    inside = Window.partitionBy(*_cols(by), _PART).orderBy(*_cols(order))
    local = keyed.withColumn(name, F.row_number().over(inside))
    for c in carry:
        local = local.withColumn(f"prev_{c}", F.lag(F.col(f"`{c}`")).over(inside))
    if slices == 1:
        return local.withColumn(name, F.col(name).cast("int")).drop(_PART)
    ends = [F.count(F.lit(1)).alias("__slice_rows")]
    if carry:
        ends.append(F.max_by(F.struct(*_cols(carry)), F.struct(*_cols(order))).alias("__last"))
    along = Window.partitionBy(*_cols(by)).orderBy(_PART)
    offsets = keyed.groupBy(*_cols(by), _PART).agg(*ends).withColumn("__offset", F.coalesce(
        F.sum("__slice_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if carry:
        offsets = offsets.withColumn("__carry", F.lag("__last").over(along)).drop("__last")
    out = join_null_safe(local, offsets.drop("__slice_rows"), [_PART] + by)
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col(name) == 1, F.col(f"__carry.`{c}`")).otherwise(F.col(f"prev_{c}")))
    return out.withColumn(name, (F.col(name) + F.col("__offset")).cast("int")).drop("__offset", "__carry", _PART)


def sort_key(df: DataFrame, column: str, direction: str = "asc", nulls: str = "last") -> list[Column]:
    """Ascending struct fields that order rows by ``column`` in ``direction`` with nulls placed.

    Descending order negates the value, so it applies to numbers, dates and timestamps.
    """
    c = F.col(f"`{column}`")
    null_rank = c.isNull() if nulls == "last" else c.isNotNull()
    if direction == "asc":
        return [null_rank, c]
    if direction != "desc":
        raise ValueError("direction is 'asc' or 'desc'")
    dtype = df.schema[column].dataType.typeName()
    if dtype == "date":
        return [null_rank, -F.unix_date(c)]
    if dtype.startswith("timestamp"):
        return [null_rank, -F.unix_micros(c.cast("timestamp"))]
    return [null_rank, -c]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` group: the row that sorts first on the ascending ``order`` fields.

    Written as an aggregate (``min_by``), so it combines map-side and never gathers a group.
    Null keys form their own group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*_cols(keys)).agg(
        F.min_by(F.struct(*_cols(rest)), F.struct(*order)).alias("__row"))
    return picked.select(*_cols(keys), *[F.col(f"__row.`{c}`").alias(c) for c in rest]).select(*df.columns)


def sequence_number(df: DataFrame, entity: str, order_by: Sequence[str], name: str = "sequence_number") -> DataFrame:
    """Ordinal of each row within its entity (``order_by`` should end with a unique id)."""
    return positions(df, [entity], order_by, name=name)


def days_since_previous(df: DataFrame, entity: str, ts: str, day: str, tiebreak: str,
                        name: str = "days_since_prev") -> DataFrame:
    """Whole days between a row's ``day`` and the entity's previous row in (ts, tiebreak) order."""
    out = positions(df, [entity], [ts, tiebreak], carry=[day], name="__pos")
    return out.withColumn(name, F.datediff(F.col(day), F.col(f"prev_{day}")).cast("int")).drop("__pos", f"prev_{day}")
