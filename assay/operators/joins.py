"""Keyed joins of the analyses: lookups, daily rates, reduced right sides, first matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.operators.ranks import keep_first


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """SQL left join: null keys never match (unlike pandas, which pairs nulls)."""
    return left.join(right, on, "left")


def join_reduced(left: DataFrame, reduced: DataFrame, left_key: str, key: str) -> DataFrame:
    """Left join with a table that an aggregate reduced to one row per ``key``; null keys never match.

    Spark does not split a frequent key of ``left`` over tasks while the other side comes straight
    from an aggregate on that key. The key's hash as a second condition makes it shuffle the few
    reduced rows once more, and then it measures and splits such keys.
    """
    same = F.col(left_key) == F.col(key)
    # Equal numbers of different types have different hashes.
    if left.schema[left_key].dataType == reduced.schema[key].dataType:
        same = same & (F.xxhash64(left_key) == F.xxhash64(key))
    return left.join(reduced, same, "left")


def join_aggregated(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                    aggs: Sequence[Column]) -> DataFrame:
    """Reduce ``right`` to one row per key with ``aggs`` first, so the left join cannot fan out."""
    reduced = right.groupBy(F.col(right_on).alias("__key")).agg(*aggs)
    return join_reduced(left, reduced, left_on, "__key").drop("__key")


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    return df.join(keys, on, "left_semi")


def daily_rates(rates: DataFrame, day: str = "data", currency: str = "cdx") -> DataFrame:
    """One rate row per (day, currency); repeated rows collapse to the first by value."""
    return keep_first(rates, [day, currency], [F.col("curs"), F.col("nominal")])


def convert_currency(df: DataFrame, rates: DataFrame, amount: str, currency: str, day: str,
                     base: str = "rub", convertible: Sequence[str] = ("kzt",), out: str = "revenue_rub",
                     found: str | None = None, rate_day: str = "data", rate_currency: str = "cdx",
                     nominal: str = "nominal", rate: str = "curs") -> DataFrame:
    """Amount in the base currency from the rate of the row's own day (never a nearby day).

    Base currency passes through; a ``convertible`` currency becomes
    ``amount / nominal * rate`` when a rate row has the same day and currency, else null;
    any other currency is null. ``found`` names an optional flag: the base currency, or a
    rate row matched. The rates table has one row per day and currency; no broadcast is
    forced, so Spark broadcasts it when its measured size is under the broadcast threshold
    (adaptive execution re-checks after the de-duplication) and shuffles both sides otherwise.
    """
    r = daily_rates(rates, rate_day, rate_currency).select(
        F.col(rate_day).alias("__rday"), F.col(rate_currency).alias("__rcur"),
        F.col(nominal).alias("__nominal"), F.col(rate).alias("__rate"), F.lit(True).alias("__hit"))
    joined = df.join(r, (F.col(day) == F.col("__rday")) & (F.col(currency) == F.col("__rcur")), "left")
    amt, cur = F.col(amount).cast("double"), F.col(currency)
    value = (F.when(cur == base, amt)
              .when(cur.isin(*convertible) & F.col("__hit"), amt / F.col("__nominal") * F.col("__rate")))
    joined = joined.withColumn(out, value)
    if found:
        joined = joined.withColumn(found, (cur == base) | F.coalesce(F.col("__hit"), F.lit(False)))
    return joined.drop("__rday", "__rcur", "__nominal", "__rate", "__hit")


def lookup_first(df: DataFrame, lookup: DataFrame, key: Column, lookup_key: Column, value: str,
                 order_by: str, default, out: str) -> DataFrame:
    """Attach ``value`` of the first lookup row (by ``order_by``) whose key matches, else ``default``.

    The lookup is reduced to one row per key by an aggregate, then left-joined: a correlated
    scan per row becomes one join.
    """
    first = lookup.groupBy(lookup_key.alias("__lk")).agg(F.min_by(F.col(value), F.col(order_by)).alias("__lv"))
    joined = join_reduced(df.withColumn("__dk", key), first, "__dk", "__lk")
    return joined.withColumn(out, F.coalesce(F.col("__lv"), F.lit(default))).drop("__dk", "__lk", "__lv")


def join_daily_rates(df: DataFrame, rates: DataFrame, day: str, currency: str,
                     rate_day: str = "data", rate_currency: str = "cdx") -> DataFrame:
    """Attach the rate row of the row's own day and currency (not as-of: a missing day is null)."""
    r = daily_rates(rates, rate_day, rate_currency)
    cond = (F.col(day) == r[rate_day]) & (F.col(currency) == r[rate_currency])
    return df.join(r, cond, "left").drop(rate_day, rate_currency)


def join_back(detail: DataFrame, summary: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Inner join of a per-key summary onto its detail rows."""
    return detail.join(summary, on, "inner")


def aligned_ratio(numerator: DataFrame, denominator: DataFrame, on: Sequence[str], num: str, den: str,
                  out: str = "ratio") -> DataFrame:
    """Key-aligned division: a full outer join, null where a side lacks the key or den is 0."""
    j = numerator.select(*on, num).join(denominator.select(*on, den), list(on), "full")
    return j.withColumn(out, F.when(F.col(den) == 0, F.lit(None).cast("double"))
                        .otherwise(F.col(num).cast("double") / F.col(den)))


def concat_columns(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Side-by-side per-key results: full outer joins on ``on``."""
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, list(on), "full")
    return out
