"""Probability functions as Spark column expressions.

Spark SQL has no error function or t distribution. Spark ships Apache Commons Math, whose
static ``Erf`` and ``Beta`` functions are reachable through ``try_reflect``; these wrappers
are meant for aggregated rows (one per test), never for raw data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
SQRT2 = math.sqrt(2.0)

ALTERNATIVES = ("two-sided", "less", "greater")


def _jvm(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def erfc(x: Column) -> Column:
    return _jvm(_ERF, "erfc", x)


def erf_inv(x: Column) -> Column:
    return _jvm(_ERF, "erfInv", x)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    return _jvm(_BETA, "regularizedBeta", x, a, b)


def normal_cdf(z: Column) -> Column:
    """P(Z <= z) for a standard normal Z."""
    return F.lit(0.5) * erfc(-z / F.lit(SQRT2))


def normal_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal Z."""
    return F.lit(0.5) * erfc(z / F.lit(SQRT2))


def normal_ppf(p: Column) -> Column:
    """The standard normal quantile: z with P(Z <= z) = p."""
    return F.lit(SQRT2) * erf_inv(F.lit(2.0) * p - F.lit(1.0))


def t_two_sided(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    return regularized_beta(dof / (dof + t * t), dof / F.lit(2.0), F.lit(0.5))


def t_cdf(t: Column, dof: Column) -> Column:
    half = F.lit(0.5) * t_two_sided(t, dof)
    return F.when(t < 0, half).otherwise(F.lit(1.0) - half)


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F(d1, d2) distribution."""
    return regularized_beta(d2 / (d2 + d1 * f), d2 / F.lit(2.0), d1 / F.lit(2.0))


def p_value_normal(z: Column, alternative: str) -> Column:
    """p-value of a z statistic: 'less' is the lower tail, 'greater' the upper one."""
    _check(alternative)
    if alternative == "less":
        return normal_cdf(z)
    if alternative == "greater":
        return normal_sf(z)
    return F.least(F.lit(1.0), F.lit(2.0) * normal_sf(F.abs(z)))


def p_value_t(t: Column, dof: Column, alternative: str) -> Column:
    _check(alternative)
    if alternative == "less":
        return t_cdf(t, dof)
    if alternative == "greater":
        return t_cdf(-t, dof)
    return t_two_sided(t, dof)


def _check(alternative: str) -> None:
    if alternative not in ALTERNATIVES:
        raise ValueError(f"alternative must be one of {ALTERNATIVES}, got {alternative!r}")
