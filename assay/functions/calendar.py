"""Calendar derivations: season, weekday names and numbers, weekend flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by month number.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}
INVALID_SEASON = "unknown"

# ISO weekday order, Monday first, with English full names.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def season(month: Column) -> Column:
    """Season label of a month number; anything else (null, 13) is ``unknown``."""
    expr = None
    for label, months in SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(INVALID_SEASON))


def iso_weekday(day: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(day) + F.lit(1)


def weekday_name(day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), iso_weekday(day))


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= F.lit(5)
