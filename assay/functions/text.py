"""Text parsing helpers: numbers in free text, price ranges, snake-case names, key folding."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of a price range "a–b": en dash or hyphen.
RANGE_PATTERN = r"(\d+(?:[.,]\d+)?)\s*[–-]\s*(\d+(?:[.,]\d+)?)"
NUMBER_PATTERN = r"(\d+(?:[.,]\d+)?)"
# A space between digits that groups thousands, as in "1 500".
GROUPING_PATTERN = r"(?<=\d)[ \u00A0\u202F](?=\d{3}(?!\d))"
# Plain decimal numbers; a cast alone also takes forms such as "5d", "0x1p3" and "nan".
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _num(c: Column) -> Column:
    return F.regexp_replace(c, ",", ".").try_cast("double")


def range_midpoint(text: Column, prefix: str) -> Column:
    """For text starting with ``prefix``: the mean of an ``a–b`` range, else the lone number.

    Digits may be grouped by spaces. Text with another prefix, no number, several numbers that
    are not a range, or null gives null.
    """
    rest = F.when(text.startswith(prefix), F.regexp_replace(F.substring(text, len(prefix) + 1, 1 << 30), GROUPING_PATTERN, ""))
    numbers = F.regexp_count(rest, F.lit(NUMBER_PATTERN))
    lo = F.regexp_extract(rest, RANGE_PATTERN, 1)
    hi = F.regexp_extract(rest, RANGE_PATTERN, 2)
    single = F.regexp_extract(rest, NUMBER_PATTERN, 1)
    return (F.when(rest.isNull(), F.lit(None).cast("double"))
             .when((lo != "") & (numbers == 2), (_num(lo) + _num(hi)) / F.lit(2.0))
             .when(numbers == 1, _num(single))
             .otherwise(F.lit(None).cast("double")))


def fold_key(text: Column) -> Column:
    """Case- and outer-space-insensitive key (Unicode lower-casing)."""
    return F.lower(F.trim(text))


def try_number(text: Column) -> Column:
    """Text to double after trimming outer white space; non-numbers become null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def snake_case(name: str) -> str:
    """Lower-case, trim, and replace each run of white space with one underscore."""
    return re.sub(r"\s+", "_", name.strip().lower())


def snake_case_names(names: Sequence[str]) -> list[str]:
    """Snake-case every name; a name equal to an earlier one gets ``_2``, ``_3``, ... appended."""
    seen: set[str] = set()
    out = []
    for name in names:
        base = snake_case(name)
        new, k = base, 1
        while new in seen:
            k += 1
            new = f"{base}_{k}"
        seen.add(new)
        out.append(new)
    return out


def contains_all(text: Column, terms: Sequence[str]) -> Column:
    """True when lower-cased text holds every term (case-insensitive); null text is false."""
    low = F.lower(text)
    cond = None
    for term in terms:
        part = low.contains(term.lower())
        cond = part if cond is None else cond & part
    return F.coalesce(cond, F.lit(False))
