"""Whole-table column derivations with native expressions: text, dates, flags, rounding, lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions.calendar import is_weekend, iso_weekday, season, weekday_name
from assay.functions.text import contains_all as _contains_all


def normalize_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lower-case text columns (Unicode-aware), to expose duplicates hidden by case."""
    return df.withColumns({c: F.lower(F.col(c)) for c in columns})


def strip_literal(df: DataFrame, column: str, text: str) -> DataFrame:
    """Remove every occurrence of a literal, such as a key prefix."""
    return df.withColumn(column, F.replace(F.col(column), F.lit(text), F.lit("")))


def year_from_text(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``{source: out}``: the integer before the first '-' of a text date, null when not a number."""
    return df.withColumns({out: F.split_part(F.col(src), F.lit("-"), F.lit(1)).try_cast("int")
                           for src, out in columns.items()})


def contains_all(df: DataFrame, column: str, terms: Sequence[str], out: str) -> DataFrame:
    """True when the text holds every term, case-insensitively; null text is false."""
    return df.withColumn(out, _contains_all(F.col(column), terms))


def parse_timestamps(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``{column: 'date' | 'timestamp_ntz'}``: parse text, bad text becoming null."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in columns.items()})


def year_to_date(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """1 January of the (possibly fractional-typed) year."""
    return df.withColumn(out or column, F.make_date(F.col(column).cast("int"), F.lit(1), F.lit(1)))


def calendar_parts(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Month number, ISO weekday number, English weekday name, weekend flag and season."""
    d = F.col(column)
    return df.withColumns({
        f"{prefix}month": F.month(d), f"{prefix}weekday_no": iso_weekday(d), f"{prefix}weekday": weekday_name(d),
        f"{prefix}is_weekend": is_weekend(d), f"{prefix}season": season(F.month(d))})


def threshold_flag(df: DataFrame, column: str, at_least, out: str) -> DataFrame:
    """1 when ``column >= at_least``, else 0 (null counts as 0)."""
    return df.withColumn(out, F.when(F.col(column) >= F.lit(at_least), 1).otherwise(0))


def round_columns(df: DataFrame, columns: Sequence[str], digits: int = 0, mode: str = "half_even") -> DataFrame:
    """Round with ``half_even`` (bround), ``half_up`` (round), ``ceil`` or ``trunc`` (toward zero)."""
    def one(c):
        col = F.col(c)
        if mode == "half_even":
            return F.bround(col, digits)
        if mode == "half_up":
            return F.round(col, digits)
        scale = F.lit(10.0 ** digits)
        if mode == "ceil":
            return F.ceil(col * scale) / scale
        if mode == "trunc":
            return (col * scale).cast("long") / scale
        raise ValueError("mode is half_even, half_up, ceil or trunc")
    return df.withColumns({c: one(c) for c in columns})


def map_values(df: DataFrame, column: str, mapping: Mapping, out: str | None = None) -> DataFrame:
    """Replace each value through a literal mapping; unmapped values become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return df.withColumn(out or column, F.try_element_at(F.create_map(*pairs), F.col(column)))
