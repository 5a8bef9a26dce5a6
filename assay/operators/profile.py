"""Profiling and data-quality reports over one or many tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.functions.numeric import ratio
from assay.functions.text import try_number
from assay.operators.common import attach_global

# Bits of one bitmap of Spark's bitmap functions, and the most bitmaps kept for a column (4 KB each).
BITMAP_BITS = 32_768
BITMAPS = 8


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long(table: str, df: DataFrame, values: Sequence[tuple[str, Column]], value_type: str) -> DataFrame:
    """One aggregate pass, turned into one row per column (position from 1)."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[expr.alias(f"__v{i}") for i, (_, expr) in enumerate(values)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                 F.col(f"__v{i}").cast(value_type).alias("value"))
        for i, (name, _) in enumerate(values)]))
    return agg.select(F.lit(table).alias("table_name"), F.col("__rows").alias("rows"), stack.alias("__s")).select(
        "table_name", "__s.position", "__s.column_name", "rows", "__s.value")


def table_info(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: Spark type, table row count and non-null count (NaN is non-null)."""
    parts = []
    for name, df in tables.items():
        long = _long(name, df, [(f.name, F.count(_q(f.name))) for f in df.schema.fields], "long")
        types = df.sparkSession.createDataFrame(
            [(i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "position int, data_type string")
        parts.append(long.join(F.broadcast(types), "position").select(
            "table_name", "position", "column_name", "data_type", "rows", F.col("value").alias("non_null")))
    return _union(parts)


def missing_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: nulls (NaN not counted), their share, and rank by nulls within the table."""
    parts = []
    for name, df in tables.items():
        parts.append(_long(name, df, [(f.name, F.count_if(_q(f.name).isNull())) for f in df.schema.fields], "long"))
    long = _union(parts).withColumnRenamed("value", "nulls")
    w = Window.partitionBy("table_name").orderBy(F.col("nulls").desc(), F.col("position").asc())
    return long.select("table_name", "column_name", "nulls", ratio(F.col("nulls"), F.col("rows")).alias("share"),
                       F.row_number().over(w).cast("int").alias("rank"))


def _whole(df: DataFrame, name: str) -> Column | None:
    """A column of whole numbers, dates or flags as longs; None for any other type."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.DateType):
        return F.unix_date(_q(name)).cast("long")
    return _q(name).cast("long") if isinstance(kind, (T.IntegralType, T.BooleanType)) else None


def _bitmap_counts(df: DataFrame, lowest: Mapping[str, int], highest: Mapping[str, int]) -> dict[str, Column]:
    """For every column whose values span few numbers, its distinct count as an aggregate over bitmaps."""
    counts = {}
    for name, low in lowest.items():
        if highest[name] - low >= BITMAPS * BITMAP_BITS:
            continue
        place = _whole(df, name) - F.lit(low)
        maps = [F.bitmap_count(F.bitmap_construct_agg(F.when(F.floor(place / BITMAP_BITS) == i, place % BITMAP_BITS)))
                for i in range((highest[name] - low) // BITMAP_BITS + 1)]
        counts[name] = reduce(lambda a, b: a + b, maps)
    return counts


def cardinality_profile(tables: Mapping[str, DataFrame], approximate: bool = False) -> DataFrame:
    """Per table and column: distinct non-null values (exact text; NaN is one value).

    Whole numbers, dates and flags that span at most ``BITMAPS * BITMAP_BITS`` numbers set bits in
    bitmaps, all in one pass, and only the bitmaps are shuffled. Any other column is read on its own
    and its distinct values are shuffled, so no row is repeated for each column.
    """
    if approximate:
        parts = [_long(name, df, [(c, F.approx_count_distinct(_q(c))) for c in df.columns], "long") for name, df in tables.items()]
        return _union(parts).select("table_name", "column_name", F.col("value").alias("distinct_values"))
    whole = {name: [(c, v) for c in df.columns if (v := _whole(df, c)) is not None] for name, df in tables.items()}
    ends = [_long(name, tables[name], [(c, F.struct(F.min(v).alias("low"), F.max(v).alias("high"))) for c, v in columns],
                  "struct<low:bigint,high:bigint>") for name, columns in whole.items() if columns]
    # One row per column, not per value.
    held = _union(ends).where("value.low IS NOT NULL").collect() if ends else []
    parts = []
    for name, df in tables.items():
        own = {r["column_name"]: r["value"] for r in held if r["table_name"] == name}
        counts = _bitmap_counts(df, {c: v["low"] for c, v in own.items()}, {c: v["high"] for c, v in own.items()})
        if counts:
            parts.append(_long(name, df, list(counts.items()), "long"))
        parts += [_long(name, df.select(_q(c)), [(c, F.count_distinct(_q(c)))], "long") for c in df.columns if c not in counts]
    return _union(parts).select("table_name", "column_name", F.col("value").alias("distinct_values"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column's domain, null included, with occurrences and the lower-cased value."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
                                for c in columns]))
    long = df.select(stack.alias("__s")).select("__s.column_name", "__s.value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "folded", F.lower("value"))


def non_numeric_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null values that do not parse as numbers after trimming, with counts per column."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("token"))
                                for c in columns]))
    long = df.select(stack.alias("__s")).select("__s.column_name", "__s.token")
    bad = long.filter(F.col("token").isNotNull() & try_number(F.col("token")).isNull())
    return bad.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_report(df: DataFrame, subsets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per named column subset: repeated key groups, surplus rows and rows in repeated groups.

    Null keys compare equal (grouping semantics), as do NaNs.
    """
    parts = []
    for name, cols in subsets.items():
        counts = df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("__n"))
        rep = F.col("__n") > 1
        parts.append(counts.agg(
            F.count_if(rep).alias("groups_repeated"),
            F.coalesce(F.sum(F.when(rep, F.col("__n") - 1)), F.lit(0)).alias("surplus_rows"),
            F.coalesce(F.sum(F.when(rep, F.col("__n"))), F.lit(0)).alias("rows_in_repeats"))
            .select(F.lit(name).alias("subset"), "groups_repeated", "surplus_rows", "rows_in_repeats"))
    return _union(parts)


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """One row per distinct repeated row (equal on ``columns``, nulls equal) with its count."""
    cols = list(columns) if columns else df.columns
    return df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def row_loss_audit(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows after each named stage, rows before (the previous stage), removed and percent removed."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows_after")).select(
        F.lit(i + 1).alias("stage_no"), F.lit(name).alias("stage"), "rows_after")
        for i, (name, df) in enumerate(stages)]
    counts = _union(parts)
    w = Window.orderBy("stage_no")
    before = F.coalesce(F.lag("rows_after").over(w), F.col("rows_after"))
    out = counts.withColumn("rows_before", before)
    return out.select(
        F.col("stage_no").cast("int"), "stage", "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        F.when(F.col("rows_before") == 0, F.lit(None).cast("double")).otherwise(
            F.lit(100.0) * (F.col("rows_before") - F.col("rows_after")) / F.col("rows_before")).alias("pct_removed"))


def relation_audit(child: DataFrame, parent: DataFrame, child_on: str, parent_on: str) -> DataFrame:
    """One row on whether ``child_on`` can join ``parent_on``: nulls, orphans, repeats, join size.

    Works on per-key counts, so keys repeated on both sides never multiply. Null matches nothing.
    """
    ck = child.groupBy(F.col(child_on).alias("key")).agg(F.count(F.lit(1)).alias("nc"))
    pk = parent.filter(F.col(parent_on).isNotNull()).groupBy(F.col(parent_on).alias("key")).agg(F.count(F.lit(1)).alias("np"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    known, matched = F.col("key").isNotNull(), F.col("np").isNotNull()
    met = ck.join(pk, "key", "left").agg(
        number(F.sum("nc")).alias("child_rows"), number(F.sum(F.when(~known, F.col("nc")))).alias("child_nulls"),
        number(F.sum(F.when(known & ~matched, F.col("nc")))).alias("orphan_rows"), F.count("np").alias("shared_keys"),
        number(F.sum(F.col("nc") * F.col("np"))).alias("join_rows"))
    repeated = pk.agg(F.count_if(F.col("np") > 1).alias("repeated_keys"))
    return attach_global(met, repeated).select("child_rows", "child_nulls", "orphan_rows", "repeated_keys", "shared_keys", "join_rows")


def join_key_audit(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Is a column fit to join on: nulls, repeats, shared keys and the predicted join size.

    The join size is ``sum(n_left * n_right)`` over shared non-null keys, computed from
    per-key counts, so the (possibly exploding) join itself is never run.
    """
    lk = left.groupBy(F.col(left_on).alias("key")).agg(F.count(F.lit(1)).alias("nl"))
    rk = right.groupBy(F.col(right_on).alias("key")).agg(F.count(F.lit(1)).alias("nr"))
    lsum = lk.agg(F.sum("nl").alias("left_rows"), F.sum(F.when(F.col("key").isNull(), F.col("nl"))).alias("left_nulls"),
                  F.count("key").alias("left_distinct"),
                  F.count_if(F.col("key").isNotNull() & (F.col("nl") > 1)).alias("left_repeated_keys"))
    rsum = rk.agg(F.sum("nr").alias("right_rows"), F.sum(F.when(F.col("key").isNull(), F.col("nr"))).alias("right_nulls"),
                  F.count("key").alias("right_distinct"))
    both = lk.filter(F.col("key").isNotNull()).join(rk.filter(F.col("key").isNotNull()), "key").agg(
        F.count(F.lit(1)).alias("shared_keys"),
        F.sum(F.col("nl").cast("decimal(38,0)") * F.col("nr").cast("decimal(38,0)")).alias("join_rows"))
    # Three whole-table aggregates of one row each.
    out = attach_global(attach_global(lsum, rsum), both)
    return out.select(
        F.coalesce("left_rows", F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce("left_nulls", F.lit(0)).cast("long").alias("left_nulls"),
        F.col("left_distinct").cast("long"), F.col("left_repeated_keys").cast("long"),
        F.coalesce("right_rows", F.lit(0)).cast("long").alias("right_rows"),
        F.coalesce("right_nulls", F.lit(0)).cast("long").alias("right_nulls"),
        F.col("right_distinct").cast("long"), F.col("shared_keys").cast("long"),
        F.coalesce("join_rows", F.lit(0)).cast("long").alias("join_rows"))


def bin_audit(df: DataFrame, value: str, label: str, edges: Sequence[float]) -> DataFrame:
    """The labels that the bin edges themselves received (proves which side is closed)."""
    return df.filter(F.col(value).isin(*[float(e) for e in edges])).select(
        F.col(value).cast("double").alias("value"), F.col(label)).distinct()


def schema_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}
