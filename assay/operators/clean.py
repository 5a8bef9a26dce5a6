"""Projections and cleaning steps: names, types, missing values, synonyms, duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.functions.text import snake_case_names, try_number
from assay.operators.common import held_groups, join_null_safe


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower snake case; a colliding name gets ``_2``, ``_3``, ..."""
    return df.toDF(*snake_case_names(df.columns))


def snake_case_plan(df: DataFrame, table_name: str) -> DataFrame:
    """The renaming as a table: one row per column position with old and new names."""
    rows = [(table_name, i + 1, old, new) for i, (old, new) in enumerate(zip(df.columns, snake_case_names(df.columns)))]
    return df.sparkSession.createDataFrame(rows, "table_name string, position int, old_name string, new_name string")


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    out = df.select(*[_q(c) for c in keep]) if keep else df
    out = out.drop(*drop)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def coerce_numeric(df: DataFrame, columns: Sequence[str], to: str = "double") -> DataFrame:
    """Text to numbers after trimming; text that is not a number becomes null."""
    return df.withColumns({c: try_number(_q(c)).cast(to) if to != "double" else try_number(_q(c)) for c in columns})


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.fillna(dict(values))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None, how: str = "any") -> DataFrame:
    return df.dropna(how=how, subset=list(subset) if subset else None)


def replace_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value replacement, used to merge synonymous category labels."""
    c = _q(column)
    expr = c
    for old, new in mapping.items():
        expr = F.when(c == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    return df.distinct()


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key group: the first by ``order`` (ascending struct fields; see ``sort_key``)."""
    from assay.operators.ranks import keep_first

    return keep_first(df, keys, order)


def split_wide_table(df: DataFrame, first: str, last: str) -> DataFrame:
    """The columns ``first`` through ``last`` of a pre-joined table, all-null rows dropped."""
    cols = df.columns[df.columns.index(first): df.columns.index(last) + 1]
    return df.select(*[_q(c) for c in cols]).dropna(how="all")


def presence_flags(df: DataFrame, columns: Mapping[str, str], total: str | None = None) -> DataFrame:
    """0/1 not-null flags named by ``columns`` (source -> flag) and, optionally, their sum."""
    out = df.withColumns({flag: _q(src).isNotNull().cast("int") for src, flag in columns.items()})
    if total:
        s = None
        for flag in columns.values():
            s = _q(flag) if s is None else s + _q(flag)
        out = out.withColumn(total, s)
    return out


def impute_group_mean(df: DataFrame, column: str, by: Sequence[str], out: str, flag: str | None = None) -> DataFrame:
    """Fill nulls of ``column`` with the mean of its ``by`` group (null when the group has none)."""
    means = df.groupBy(*[_q(c) for c in by]).agg(F.avg(column).alias("__group_mean"))
    joined = join_null_safe(df, held_groups(means, by), list(by), "left")
    joined = joined.withColumn(out, F.coalesce(_q(column).cast("double"), F.col("__group_mean")))
    if flag:
        joined = joined.withColumn(flag, _q(column).isNull() & F.col("__group_mean").isNotNull())
    return joined.drop("__group_mean")


_INT_TYPES = [("tinyint", -(1 << 7), (1 << 7) - 1), ("smallint", -(1 << 15), (1 << 15) - 1),
              ("int", -(1 << 31), (1 << 31) - 1), ("bigint", -(1 << 63), (1 << 63) - 1)]


def downcast_plan(df: DataFrame) -> DataFrame:
    """The narrowest type holding every value of each numeric column, from one aggregate pass.

    Integers take the smallest of tinyint/smallint/int/bigint covering [min, max]. Floating
    columns become float only when every value survives the round trip through single
    precision. An all-null column keeps its type.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    aggs = []
    for i, f in enumerate(fields):
        c = _q(f.name)
        aggs += [F.min(c).cast("double").alias(f"__min{i}"), F.max(c).cast("double").alias(f"__max{i}"),
                 F.count(c).alias(f"__n{i}")]
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(c.isNotNull() & ~(c.cast("float").cast("double").eqNullSafe(c.cast("double"))))
                        .alias(f"__lossy{i}"))
        else:
            aggs.append(F.lit(0).alias(f"__lossy{i}"))
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        old = f.dataType.simpleString()
        lo, hi, n = F.col(f"__min{i}"), F.col(f"__max{i}"), F.col(f"__n{i}")
        if isinstance(f.dataType, T.IntegralType):
            choice = F.lit(old)
            for name, tmin, tmax in reversed(_INT_TYPES):
                choice = F.when((lo >= F.lit(float(tmin))) & (hi <= F.lit(float(tmax))), F.lit(name)).otherwise(choice)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            choice = F.when(F.col(f"__lossy{i}") == 0, F.lit("float")).otherwise(F.lit(old))
        else:
            choice = F.lit(old)
        choice = F.when(n == 0, F.lit(old)).otherwise(choice)
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(old).alias("old_type"),
                             choice.alias("new_type"), lo.alias("min_value"), hi.alias("max_value")))
    return stats.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def downcast_numeric(df: DataFrame) -> DataFrame:
    """Cast each numeric column to the type chosen by ``downcast_plan`` (one small job first)."""
    plan = {r["column_name"]: r["new_type"] for r in downcast_plan(df).collect()}
    return df.select(*[_q(c).cast(plan[c]).alias(c) if c in plan else _q(c) for c in df.columns])
