"""Experiment validity checks and two-sample hypothesis tests.

Every test takes one long table with a group column and a value column. Samples never leave
the executors: each test reduces the rows to sufficient statistics in one aggregate per
segment, and the statistic and p-value are column expressions over those reduced rows.
Statistics are always arm ``a`` minus arm ``b``; ``less`` means ``a`` is below ``b``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions import stats
from assay.functions.numeric import ratio
from assay.operators.ranks import SLICE_ROWS, running_counts

TEST_COLUMNS = ["n_a", "n_b", "mean_a", "mean_b", "statistic", "p_value", "reject"]


def _null() -> Column:
    return F.lit(None).cast("double")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def _arm_moments(df: DataFrame, group: str, value: str, a: str, b: str, by: Sequence[str]) -> DataFrame:
    g, v = F.col(group), F.col(value).cast("double")
    va, vb = F.when(g == a, v), F.when(g == b, v)
    return df.groupBy(*_cols(by)).agg(
        F.count(va).alias("n_a"), F.count(vb).alias("n_b"),
        F.avg(va).alias("mean_a"), F.avg(vb).alias("mean_b"),
        F.var_samp(va).alias("var_a"), F.var_samp(vb).alias("var_b"),
        # Merged variances of equal values can differ from zero by rounding; their range can't.
        (F.coalesce(F.min(va) < F.max(va), F.lit(False)) | F.coalesce(F.min(vb) < F.max(vb), F.lit(False))).alias("spread"))


def _finish(df: DataFrame, by: Sequence[str], alpha: float, extra: Sequence[str] = ()) -> DataFrame:
    return df.select(*_cols(by), F.col("n_a").cast("long").alias("n_a"), F.col("n_b").cast("long").alias("n_b"),
                     "mean_a", "mean_b", "statistic", *extra, "p_value",
                     (F.col("p_value") < F.lit(alpha)).alias("reject"))


def student_t_test(df: DataFrame, value: str, group: str, a: str, b: str,
                   alternative: str = "two-sided", alpha: float = 0.05, by: Sequence[str] = (),
                   with_df: bool = False) -> DataFrame:
    """Student's t-test with pooled variance.

    Null statistic when an arm is empty, there are fewer than three values, or no spread.
    """
    m = _arm_moments(df, group, value, a, b, by)
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    dof = na + nb - F.lit(2.0)
    # An arm with one value adds nothing to the pooled sum of squares but still counts.
    ss_a = F.when(F.col("n_a") > 1, (na - 1) * F.col("var_a")).otherwise(F.lit(0.0))
    ss_b = F.when(F.col("n_b") > 1, (nb - 1) * F.col("var_b")).otherwise(F.lit(0.0))
    pooled = (ss_a + ss_b) / dof
    se = F.sqrt(pooled * (F.lit(1.0) / na + F.lit(1.0) / nb))
    ok = (F.col("n_a") >= 1) & (F.col("n_b") >= 1) & (dof > 0) & F.col("spread") & (se > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / se)
    m = m.withColumn("statistic", t).withColumn("df", F.when(ok, dof))
    m = m.withColumn("p_value", F.when(ok, stats.p_value_t(F.col("statistic"), F.col("df"), alternative)))
    return _finish(m, by, alpha, ["df"] if with_df else [])


def welch_t_test(df: DataFrame, value: str, group: str, a: str, b: str,
                 alternative: str = "two-sided", alpha: float = 0.05, by: Sequence[str] = (),
                 with_df: bool = False) -> DataFrame:
    """Welch's unequal-variance t-test with Welch-Satterthwaite degrees of freedom."""
    m = _arm_moments(df, group, value, a, b, by)
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    wa, wb = F.col("var_a") / na, F.col("var_b") / nb
    se = F.sqrt(wa + wb)
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & F.col("spread") & (se > 0)
    dof = (wa + wb) * (wa + wb) / (wa * wa / (na - 1) + wb * wb / (nb - 1))
    m = (m.withColumn("statistic", F.when(ok, (F.col("mean_a") - F.col("mean_b")) / se))
          .withColumn("df", F.when(ok, dof)))
    m = m.withColumn("p_value", F.when(ok, stats.p_value_t(F.col("statistic"), F.col("df"), alternative)))
    return _finish(m, by, alpha, ["df"] if with_df else [])


def mann_whitney_u(df: DataFrame, value: str, group: str, a: str, b: str,
                   alternative: str = "two-sided", alpha: float = 0.05, by: Sequence[str] = (),
                   continuity: bool = True, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Mann-Whitney U with mid-ranks for ties and the tie-corrected normal approximation.

    ``statistic`` is U of arm ``a`` (its rank sum minus n_a(n_a + 1)/2). Ranks come from
    running counts over distinct values (see ``assay.operators.ranks``), never a global sort
    into one partition.
    """
    stats._check(alternative)
    by = list(by)
    g, v = F.col(group), F.col(value)
    counts = (df.filter(g.isin(a, b) & v.isNotNull())
                .groupBy(*_cols(by), v.alias("__v"))
                .agg(F.count(F.when(g == a, 1)).alias("__ca"), F.count(F.when(g == b, 1)).alias("__cb"))
                .withColumn("__t", F.col("__ca") + F.col("__cb")))
    ranked = running_counts(counts, by, "__v", "__t", df.count(), slice_rows)
    t = F.col("__t").cast("double")
    midrank = F.col("rows_before").cast("double") + (t + F.lit(1.0)) / F.lit(2.0)
    reduced = ranked.groupBy(*_cols(by)).agg(
        F.coalesce(F.sum("__ca"), F.lit(0)).alias("n_a"), F.coalesce(F.sum("__cb"), F.lit(0)).alias("n_b"),
        F.sum(F.col("__ca") * midrank).alias("__ra"),
        F.sum(F.col("__ca") * F.col("__v").cast("double")).alias("__sa"),
        F.sum(F.col("__cb") * F.col("__v").cast("double")).alias("__sb"),
        F.sum(t * t * t - t).alias("__ties"), (F.min("__v") < F.max("__v")).alias("__spread"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    big_n = na + nb
    u_a = F.col("__ra") - na * (na + F.lit(1.0)) / F.lit(2.0)
    mu = na * nb / F.lit(2.0)
    sigma = F.sqrt(na * nb / F.lit(12.0) * ((big_n + 1) - F.col("__ties") / (big_n * (big_n - 1))))
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0) & F.col("__spread") & (sigma > 0)
    cc = F.lit(0.5 if continuity else 0.0)
    if alternative == "less":
        p = stats.normal_cdf((u_a - mu + cc) / sigma)
    elif alternative == "greater":
        p = stats.normal_sf((u_a - mu - cc) / sigma)
    else:
        u_big = F.greatest(u_a, na * nb - u_a)
        p = F.least(F.lit(1.0), F.lit(2.0) * stats.normal_sf((u_big - mu - cc) / sigma))
    out = (reduced.withColumn("mean_a", ratio(F.col("__sa"), F.col("n_a")))
                  .withColumn("mean_b", ratio(F.col("__sb"), F.col("n_b")))
                  .withColumn("statistic", F.when(ok, u_a))
                  .withColumn("p_value", F.when(ok, p)))
    return _finish(out, by, alpha)


def proportions_z_test(df: DataFrame, flag: str, group: str, a: str, b: str,
                       alternative: str = "two-sided", alpha: float = 0.05,
                       by: Sequence[str] = ()) -> DataFrame:
    """Pooled two-proportion z-test on a 0/1 column: ``z = (p_a - p_b) / se(pooled p)``."""
    g, f = F.col(group), F.col(flag).cast("double")
    m = df.groupBy(*_cols(by)).agg(
        F.count(F.when(g == a, f)).alias("n_a"), F.count(F.when(g == b, f)).alias("n_b"),
        F.sum(F.when(g == a, f)).alias("__xa"), F.sum(F.when(g == b, f)).alias("__xb"))
    return proportions_z_from_counts(m, "__xa", "n_a", "__xb", "n_b", alternative, alpha, by)


def proportions_z_from_counts(df: DataFrame, success_a: str, trials_a: str, success_b: str, trials_b: str,
                              alternative: str = "two-sided", alpha: float = 0.05,
                              by: Sequence[str] = ()) -> DataFrame:
    """The pooled two-proportion z-test from success and trial counts per row."""
    xa, xb = F.coalesce(F.col(success_a), F.lit(0)).cast("double"), F.coalesce(F.col(success_b), F.lit(0)).cast("double")
    na, nb = F.col(trials_a).cast("double"), F.col(trials_b).cast("double")
    pa, pb = xa / na, xb / nb
    pooled = (xa + xb) / (na + nb)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / na + F.lit(1.0) / nb))
    ok = (na > 0) & (nb > 0) & (se > 0)
    z = F.when(ok, (pa - pb) / se)
    out = (df.withColumn("n_a", F.col(trials_a)).withColumn("n_b", F.col(trials_b))
             .withColumn("mean_a", F.when(na > 0, pa)).withColumn("mean_b", F.when(nb > 0, pb))
             .withColumn("statistic", z)
             .withColumn("p_value", F.when(ok, stats.p_value_normal(F.col("statistic"), alternative))))
    return _finish(out, by, alpha)


def levene_test(df: DataFrame, value: str, group: str, a: str, b: str, alpha: float = 0.05,
                by: Sequence[str] = ()) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test for equal spread of two groups.

    Each value becomes its absolute deviation from its group's median; with two groups the
    one-way ANOVA F of the deviations equals the square of the pooled t statistic, and its
    upper F(1, N - 2) tail equals the two-sided t p-value. ``mean_a``/``mean_b`` are the mean
    deviations.
    """
    from assay.operators.ranks import exact_quantiles
    from assay.operators.common import held_groups, join_null_safe

    by = list(by)
    rows = df.filter(F.col(group).isin(a, b) & F.col(value).isNotNull())
    medians = exact_quantiles(rows, value, [0.5], by + [group], names=["__median"]).drop("n")
    dev = join_null_safe(rows, held_groups(medians, by + [group]), by + [group]).withColumn(
        "__dev", F.abs(F.col(value).cast("double") - F.col("__median")))
    t = student_t_test(dev, "__dev", group, a, b, "two-sided", alpha, by)
    return (t.withColumn("p_value", F.col("p_value"))
             .withColumn("statistic", F.col("statistic") * F.col("statistic"))
             .withColumn("reject", F.col("p_value") < F.lit(alpha)))


def group_balance(df: DataFrame, unit: str, group: str, a: str, b: str) -> DataFrame:
    """Distinct units per arm, their shares, and ``100 * |A - B| / A``."""
    g, u = F.col(group), F.col(unit)
    m = df.filter(g.isin(a, b)).agg(
        F.count_distinct(F.when(g == a, u)).alias("users_a"),
        F.count_distinct(F.when(g == b, u)).alias("users_b"))
    total = F.col("users_a") + F.col("users_b")
    return m.select(
        "users_a", "users_b",
        ratio(F.col("users_a"), total).alias("share_a"), ratio(F.col("users_b"), total).alias("share_b"),
        F.when(F.col("users_a") == 0, _null()).otherwise(
            F.lit(100.0) * F.abs(F.col("users_a") - F.col("users_b")) / F.col("users_a")).alias("gap_pct"))


def group_overlap(df: DataFrame, unit: str, group: str, count_distinct_of: str | None = None) -> DataFrame:
    """Units present in more than one (non-null) arm, with the number of arms.

    With ``count_distinct_of`` set, also the number of distinct values of that column
    (such as sessions) the unit has in the test rows.
    """
    rows = df.filter(F.col(group).isNotNull())
    aggs = [F.count_distinct(group).alias("arms")]
    if count_distinct_of:
        aggs.append(F.count_distinct(count_distinct_of).alias("sessions"))
    return rows.groupBy(unit).agg(*aggs).filter(F.col("arms") > 1)


def covariate_balance(df: DataFrame, unit: str, group: str, covariates: Sequence[str]) -> DataFrame:
    """Share of each arm's units per covariate value; shares within covariate and arm sum to 1."""
    from pyspark.sql import Window

    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).cast("string").alias("value"))
                                for c in covariates]))
    long = df.select(F.col(unit), F.col(group).alias("test_group"), stack.alias("__cv")).select(
        unit, "test_group", "__cv.covariate", "__cv.value")
    users = long.groupBy("covariate", "test_group", "value").agg(F.count_distinct(unit).alias("users"))
    w = Window.partitionBy("covariate", "test_group")
    return users.withColumn("share", F.col("users") / F.sum("users").over(w))


def rate_difference(df: DataFrame, flag: str, group: str, a: str, b: str) -> DataFrame:
    """Each arm's rate of a 0/1 flag, with ``b - a``, its absolute value and ``(b - a) / a``."""
    g, f = F.col(group), F.col(flag).cast("double")
    m = df.agg(F.count(F.when(g == a, 1)).alias("sessions_a"), F.count(F.when(g == b, 1)).alias("sessions_b"),
               F.avg(F.when(g == a, f)).alias("rate_a"), F.avg(F.when(g == b, f)).alias("rate_b"))
    diff = F.col("rate_b") - F.col("rate_a")
    return m.select("sessions_a", "sessions_b", "rate_a", "rate_b", diff.alias("diff"),
                    F.abs(diff).alias("abs_diff"),
                    F.when((F.col("rate_a") == 0) | F.col("rate_a").isNull(), _null())
                     .otherwise(diff / F.col("rate_a")).alias("rel_diff"))


def sample_size_per_arm(effect_size: Column, alpha: Column, power: Column) -> Column:
    """Per-arm size for a two-sided two-sample z design with equal arms:
    ``n = 2 ((z(1 - alpha/2) + z(power)) / effect_size)^2``."""
    z_sum = stats.normal_ppf(F.lit(1.0) - alpha / F.lit(2.0)) + stats.normal_ppf(power)
    return F.lit(2.0) * F.pow(z_sum / effect_size, 2)


def experiment_plan(daily_users: DataFrame, designs: Sequence[tuple[float, float, float]],
                    users_col: str = "users", by: Sequence[str] = ()) -> DataFrame:
    """Sample size and duration for each design against mean daily traffic per segment.

    ``daily_users`` has one row per (segment, day) with the distinct-unit count; ``designs``
    lists ``(effect_size, alpha, power)`` parameter triples, expanded on each segment's
    aggregated row. Duration in days is ``ceil(2 n / ceil(mean daily users))`` with the
    unrounded ``n``.
    """
    traffic = daily_users.groupBy(*_cols(by)).agg(F.avg(users_col).alias("mean_daily_users"))
    grid = F.array(*[F.struct(F.lit(float(e)).alias("effect_size"), F.lit(float(a)).alias("alpha"),
                              F.lit(float(p)).alias("power")) for e, a, p in designs])
    expanded = traffic.select(*_cols(by), "mean_daily_users", F.inline(grid))
    plan = expanded.withColumn("n_per_arm", sample_size_per_arm(F.col("effect_size"), F.col("alpha"), F.col("power")))
    return plan.select(
        *_cols(by), "effect_size", "alpha", "power", "n_per_arm",
        F.ceil("n_per_arm").cast("long").alias("n_per_arm_ceil"), "mean_daily_users",
        F.ceil(F.lit(2.0) * F.col("n_per_arm") / F.ceil("mean_daily_users")).cast("long").alias("days"))
