"""A/B experiment on app sessions: baseline traffic, planning, monitoring and the readout.

Sessions arrive with exact repeated rows and late rows; every report works on distinct
``session_id`` values. Test rows are those with an arm; history rows have none.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.functions.numeric import ratio
from assay.functions.stats import p_value_normal
from assay.operators import experiments as ex
from assay.operators.common import attach_global
from assay.operators.ranks import positions
from assay.sources import read_table

log = logging.getLogger(__name__)

ARM_A, ARM_B = "A", "B"
SUCCESS_PAGES = 4
# Part files per micro-batch when the monitor replays a stored sessions table.
REPLAY_FILES_PER_BATCH = 64


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id. Rows equal in session_id are copies, so any one represents it."""
    return sessions.dropDuplicates(["session_id"])


def with_success(sessions: DataFrame, pages: int = SUCCESS_PAGES, name: str = "success") -> DataFrame:
    """0/1 flag: the session viewed at least ``pages`` pages; a null page count is a failure."""
    return sessions.withColumn(name, F.when(F.col("page_counter") >= pages, 1).otherwise(0))


def test_rows(sessions: DataFrame, a: str = ARM_A, b: str = ARM_B) -> DataFrame:
    return sessions.filter(F.col("test_group").isin(a, b))


def daily_registration_share(sessions: DataFrame) -> DataFrame:
    """Per day: active users, registered users and their ratio, over all sessions."""
    u = F.col("user_id")
    out = sessions.groupBy("session_date").agg(
        F.count_distinct(u).alias("users"),
        F.count_distinct(F.when(F.col("registration_flag") == 1, u)).alias("registered_users"))
    return out.withColumn("registered_share", ratio(F.col("registered_users"), F.col("users")))


def daily_success_rate(sessions: DataFrame, pages: int = SUCCESS_PAGES) -> DataFrame:
    """Per day and arm (history as its own null arm): sessions, successes and their share."""
    s = with_success(distinct_sessions(sessions), pages)
    out = s.groupBy("session_date", "test_group").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("success").cast("long").alias("successes"))
    return out.withColumn("success_rate", ratio(F.col("successes"), F.col("sessions")))


def success_rate_range(sessions: DataFrame, pages: int = SUCCESS_PAGES) -> DataFrame:
    """Lowest and highest daily success rate before the test, and the first day of each."""
    days = daily_success_rate(sessions, pages).filter(F.col("test_group").isNull())
    rate, day = F.col("success_rate"), F.col("session_date")
    return days.agg(F.count(F.lit(1)).alias("days"), F.min(rate).alias("min_rate"), F.min_by(day, F.struct(rate, day)).alias("min_day"),
                    F.max(rate).alias("max_rate"), F.min_by(day, F.struct(-rate, day)).alias("max_day"))


def session_readout_tests(sessions: DataFrame, pages: int = SUCCESS_PAGES, a: str = ARM_A, b: str = ARM_B, alpha: float = 0.05) -> DataFrame:
    """Have the arms equally many sessions per day, and do single sessions of ``a`` succeed less?"""
    test = with_success(distinct_sessions(test_rows(sessions, a, b)), pages)
    per_day = test.groupBy("session_date", "test_group").agg(F.count(F.lit(1)).alias("sessions"))
    enough = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    traffic = ex.student_t_test(per_day, "sessions", "test_group", a, b, "two-sided", alpha)
    traffic = traffic.withColumns({c: F.when(enough, F.col(c)) for c in ("statistic", "p_value", "reject")})
    success = ex.mann_whitney_u(test, "success", "test_group", a, b, "less", alpha)
    return traffic.select(F.lit("traffic_t_sessions").alias("test"), *ex.TEST_COLUMNS).unionByName(
        success.select(F.lit("mann_whitney_sessions").alias("test"), *ex.TEST_COLUMNS))


def daily_users(sessions: DataFrame, by_arm: bool = True) -> DataFrame:
    keys = ["session_date", "test_group"] if by_arm else ["session_date"]
    return sessions.groupBy(*keys).agg(F.count_distinct("user_id").alias("users"),
                                       F.count_distinct("session_id").alias("sessions"))


def experiment_plan(sessions: DataFrame, effect_size: float = 0.03, alpha: float = 0.05,
                    power: float = 0.8) -> DataFrame:
    """Sample size per arm and duration in days from the pre-test (arm-less) traffic history."""
    history = sessions.filter(F.col("test_group").isNull())
    per_day = history.groupBy("session_date").agg(F.count_distinct("user_id").alias("users"))
    return ex.experiment_plan(per_day, [(effect_size, alpha, power)])


def experiment_progress(sessions: DataFrame, effect_size: float = 0.03, alpha: float = 0.05, power: float = 0.8,
                        a: str = ARM_A, b: str = ARM_B) -> DataFrame:
    """Per arm: users, sessions and days enrolled so far, against the plan from pre-test traffic.

    ``sample_reached`` is users over the planned sample per arm; ``days_left`` is the planned
    duration minus the calendar days the arm has run (never below 0). Both are read off one
    aggregate per arm and the one-row plan, so the report costs two aggregations of the table.
    """
    test = distinct_sessions(test_rows(sessions, a, b))
    per_arm = test.groupBy("test_group").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("sessions"),
        F.min("session_date").alias("first_day"), F.max("session_date").alias("last_day"),
        F.count_distinct("session_date").alias("days_observed"))
    plan = experiment_plan(sessions, effect_size, alpha, power).select("n_per_arm_ceil", F.col("days").alias("planned_days"))
    elapsed = (F.datediff("last_day", "first_day") + 1).cast("long")
    return attach_global(per_arm, plan).select(
        "test_group", "users", "sessions", "first_day", "last_day", elapsed.alias("days_elapsed"),
        F.col("days_observed").cast("long"), "n_per_arm_ceil", "planned_days",
        ratio(F.col("users"), F.col("n_per_arm_ceil")).alias("sample_reached"),
        F.greatest(F.col("planned_days") - elapsed, F.lit(0).cast("long")).alias("days_left"))


def sessions_per_user_distribution(sessions: DataFrame) -> DataFrame:
    """How many users have 1, 2, 3, ... distinct sessions in the history, with their share.

    Two aggregations: distinct sessions per user (map-side combined per user), then users per
    session count, a table bounded by the largest session count.
    """
    per_user = sessions.groupBy("user_id").agg(F.count_distinct("session_id").alias("sessions"))
    counts = per_user.groupBy("sessions").agg(F.count(F.lit(1)).alias("users"))
    return attach_global(counts, counts.agg(F.sum("users").alias("__all"))).select(
        "sessions", "users", ratio(F.col("users"), F.col("__all")).alias("share"))


def group_balance(sessions: DataFrame, a: str = ARM_A, b: str = ARM_B) -> DataFrame:
    return ex.group_balance(sessions, "user_id", "test_group", a, b)


def group_overlap(sessions: DataFrame) -> DataFrame:
    """Users with sessions in two or more arms, with their distinct test sessions."""
    return ex.group_overlap(sessions, "user_id", "test_group", count_distinct_of="session_id")


def covariate_balance(sessions: DataFrame, covariates=("device", "region"),
                      a: str = ARM_A, b: str = ARM_B) -> DataFrame:
    return ex.covariate_balance(test_rows(sessions, a, b), "user_id", "test_group", list(covariates))


def rate_difference(sessions: DataFrame, pages: int = SUCCESS_PAGES,
                    a: str = ARM_A, b: str = ARM_B) -> DataFrame:
    s = with_success(distinct_sessions(test_rows(sessions, a, b)), pages)
    return ex.rate_difference(s, "success", "test_group", a, b)


def traffic_daily_users_by_arm(sessions: DataFrame, a: str = ARM_A, b: str = ARM_B) -> DataFrame:
    return daily_users(test_rows(sessions, a, b))


def page_depth_users(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("test_group", "page_counter").agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("session_id").alias("sessions"))


def approx_daily_users(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day and arm (bounded memory per group)."""
    return sessions.groupBy("session_date", "test_group").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def session_sequence_numbers(sessions: DataFrame) -> DataFrame:
    """Ordinal of each session within its user by start time, then session id."""
    s = distinct_sessions(sessions).select("session_id", "user_id", "session_start_ts")
    return positions(s, ["user_id"], ["session_start_ts", "session_id"], name="session_number")


def top_session_user(sessions: DataFrame) -> DataFrame:
    """All sessions of the user with the most distinct sessions (smallest user_id on a tie)."""
    s = distinct_sessions(sessions)
    per_user = s.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    top = per_user.agg(F.min_by("user_id", F.struct(-F.col("n"), F.col("user_id"))).alias("user_id"))
    rows = s.join(F.broadcast(top), "user_id", "left_semi").select(
        "user_id", "session_id", "session_start_ts", "session_date", "page_counter")
    return positions(rows, ["user_id"], ["session_start_ts", "session_id"], name="session_number")


def readout_checks(sessions: DataFrame, a: str = ARM_A, b: str = ARM_B) -> DataFrame:
    """One row: users per arm, their percent gap, and users seen in both arms."""
    test = test_rows(sessions, a, b)
    overlap = ex.group_overlap(test, "user_id", "test_group").agg(F.count(F.lit(1)).alias("users_in_both"))
    return attach_global(ex.group_balance(test, "user_id", "test_group", a, b), overlap)


def ab_readout(sessions: DataFrame, pages: int = SUCCESS_PAGES, a: str = ARM_A, b: str = ARM_B,
               alpha: float = 0.05, check: bool = True, max_gap_pct: float = 1.0) -> DataFrame:
    """Traffic check and three tests of whether arm a's success is below arm b's.

    Rows: ``traffic_t`` (pooled t, two-sided, daily distinct users per arm),
    ``mann_whitney_daily_rate`` (U, 'less', daily success rates), ``student_t_sessions``
    (pooled t, 'less', 0/1 session flags) and ``proportions_z`` (pooled z, 'less').
    With ``check`` the arm balance and overlap are computed first and logged; a gap above
    ``max_gap_pct`` or users in both arms produce a warning, as they weaken the readout.
    """
    test = distinct_sessions(test_rows(sessions, a, b))
    if check:
        row = readout_checks(test, a, b).first()
        if row is not None:
            log.info("arm balance: users_a=%s users_b=%s gap_pct=%s users_in_both=%s",
                     row["users_a"], row["users_b"], row["gap_pct"], row["users_in_both"])
            if (row["gap_pct"] is not None and row["gap_pct"] > max_gap_pct) or row["users_in_both"]:
                log.warning("arm check failed: gap_pct=%s, users in both arms=%s",
                            row["gap_pct"], row["users_in_both"])
    flagged = with_success(test, pages)
    per_day_users = test.groupBy("session_date", "test_group").agg(F.count_distinct("user_id").alias("users"))
    per_day_rate = flagged.groupBy("session_date", "test_group").agg(F.avg("success").alias("rate"))
    parts = [
        ("traffic_t", ex.student_t_test(per_day_users, "users", "test_group", a, b, "two-sided", alpha)),
        ("mann_whitney_daily_rate", ex.mann_whitney_u(per_day_rate, "rate", "test_group", a, b, "less", alpha)),
        ("student_t_sessions", ex.student_t_test(flagged, "success", "test_group", a, b, "less", alpha)),
        ("proportions_z", ex.proportions_z_test(flagged, "success", "test_group", a, b, "less", alpha)),
    ]
    out = None
    for name, part in parts:
        part = part.select(F.lit(name).alias("test"), *ex.TEST_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def ab_readout_by_user(sessions: DataFrame, pages: int = SUCCESS_PAGES, a: str = ARM_A, b: str = ARM_B, alpha: float = 0.05) -> DataFrame:
    """Is the success rate of ``a`` below that of ``b``, when sessions of one user are alike?

    The user, not the session, is the unit: the variance of a rate comes from how far each
    user's successes are from what the arm's rate predicts for their number of sessions. Always
    one row; no verdict with fewer than two users in an arm or without any spread.
    """
    test = with_success(distinct_sessions(test_rows(sessions, a, b)), pages)
    units = test.groupBy("test_group", "user_id").agg(F.count(F.lit(1)).cast("double").alias("m"), F.sum("success").cast("double").alias("s"))
    m, s = F.col("m"), F.col("s")
    parts = {"m": F.sum, "s": F.sum, "mm": F.sum, "ss": F.sum, "ms": F.sum, "low": F.min, "high": F.max}
    values = {"m": m, "s": s, "mm": m * m, "ss": s * s, "ms": m * s, "low": s / m, "high": s / m}
    sums = units.agg(*[F.count_if(F.col("test_group") == arm).alias(f"users_{x}") for x, arm in (("a", a), ("b", b))],
                     *[parts[k](F.when(F.col("test_group") == arm, v)).alias(f"{k}_{x}") for k, v in values.items() for x, arm in (("a", a), ("b", b))])

    def variance(x: str) -> Column:
        n, rate = F.col(f"users_{x}"), F.col(f"rate_{x}")
        squares = F.col(f"ss_{x}") - 2 * rate * F.col(f"ms_{x}") + rate * rate * F.col(f"mm_{x}")
        spread = F.when(F.col(f"low_{x}") == F.col(f"high_{x}"), 0.0).otherwise(F.greatest(squares, F.lit(0.0)))
        return F.when(n > 1, n / (n - 1) * spread / F.col(f"m_{x}") ** 2)

    rated = sums.withColumns({f"rate_{x}": F.col(f"s_{x}") / F.col(f"m_{x}") for x in "ab"})
    tested = rated.withColumn("std_error", F.sqrt(variance("a") + variance("b")))
    tested = tested.withColumn("statistic", F.when(F.col("std_error") > 0, (F.col("rate_a") - F.col("rate_b")) / F.col("std_error")))
    tested = tested.withColumn("p_value", p_value_normal(F.col("statistic"), "less"))
    return tested.select("users_a", "users_b", "rate_a", "rate_b", "std_error", "statistic", "p_value", (F.col("p_value") < alpha).alias("reject"))


def experiment_stop_check(sessions: DataFrame, pages: int = SUCCESS_PAGES, a: str = ARM_A, b: str = ARM_B, alpha: float = 0.05) -> DataFrame:
    """For each day of the test, the readout by user up to it, and whether the test could stop then.

    The risk ``alpha`` is shared by all days, so looking every day raises no false alarms. A
    user's totals change on active days only; the sums over users follow from these changes, so
    no session is read more than once.
    """
    test = with_success(distinct_sessions(test_rows(sessions, a, b)), pages)
    daily = test.groupBy("test_group", "user_id", "session_date").agg(F.count("*").cast("double").alias("m"), F.sum("success").cast("double").alias("s"))
    own = Window.partitionBy("test_group", "user_id").orderBy("session_date")
    totals = daily.withColumns({"to_m": F.sum("m").over(own), "to_s": F.sum("s").over(own)})
    m, s, to_m, to_s = (F.col(c) for c in ("m", "s", "to_m", "to_s"))
    changes = {"users": (m == to_m).cast("long"), "m": m, "s": s, "mm": to_m ** 2 - (to_m - m) ** 2, "ss": to_s ** 2 - (to_s - s) ** 2,
               "ms": to_m * to_s - (to_m - m) * (to_s - s)}
    by_day = totals.groupBy("session_date").agg(*[F.sum(F.when(F.col("test_group") == arm, v).otherwise(0)).alias(f"{k}_{x}")
                                                  for k, v in changes.items() for x, arm in (("a", a), ("b", b))])
    # A row per day from here on.
    until = Window.orderBy("session_date")
    sums = by_day.withColumns({c: F.sum(c).over(until) for c in by_day.columns if c != "session_date"})

    def variance(x: str) -> Column:
        n, rate, total = F.col(f"users_{x}"), F.col(f"rate_{x}"), F.col(f"ss_{x}")
        squares = total - 2 * rate * F.col(f"ms_{x}") + rate * rate * F.col(f"mm_{x}")
        # What rounding leaves where all users have one rate is no spread.
        return F.when(n > 1, F.when(squares > 1e-13 * total, n / (n - 1) * squares / F.col(f"m_{x}") ** 2).otherwise(0.0))

    rated = sums.withColumns({f"rate_{x}": ratio(F.col(f"s_{x}"), F.col(f"m_{x}")) for x in "ab"})
    error = F.sqrt(variance("a") + variance("b"))
    tested = rated.withColumn("statistic", F.when(error > 0, (F.col("rate_a") - F.col("rate_b")) / error)).withColumn("p_value", p_value_normal(F.col("statistic"), "less"))
    looks = F.count("*").over(Window.partitionBy(F.lit(1)))
    return tested.withColumn("looks", looks).withColumn("threshold", alpha / F.col("looks")).select(
        "session_date", "users_a", "users_b", "rate_a", "rate_b", "p_value", "looks", "threshold", (F.col("p_value") < F.col("threshold")).alias("stop"))


def install_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Share of the users installed on one day who come back on each later day.

    Cohorts installed before the first observed day are left out, since their first days were not
    seen. A user's days and a cohort's days are collected; both are bounded by the length of the
    observed period.
    """
    period = sessions.agg(F.min("session_date").alias("first_day"), F.max("session_date").alias("last_day"))
    users = sessions.groupBy("user_id").agg(F.min("install_date").alias("install_date"), F.collect_set("session_date").alias("days"))
    # Day -1 stands for the user as such.
    day = F.explode(F.concat(F.array(F.lit(-1)), F.filter(F.transform("days", lambda d: F.datediff(d, "install_date")), lambda n: n >= 0)))
    counts = users.select("install_date", day.alias("day")).groupBy("install_date", "day").agg(F.count(F.lit(1)).alias("users"))
    cohorts = counts.groupBy("install_date").agg(F.map_from_entries(F.collect_list(F.struct("day", "users"))).alias("active"))
    seen = attach_global(cohorts, period).filter((F.col("install_date") >= F.col("first_day")) & (F.col("install_date") <= F.col("last_day")))
    rows = seen.select("install_date", "active", F.explode(F.sequence(F.lit(0), F.datediff("last_day", "install_date"))).alias("day_no"))
    on_day = rows.select("install_date", "day_no", F.try_element_at("active", F.lit(-1)).alias("users"),
                         F.coalesce(F.try_element_at("active", F.col("day_no")), F.lit(0)).cast("long").alias("active_users"))
    return on_day.withColumn("retention", ratio(F.col("active_users"), F.col("users")))


# Jobs over a data folder -----------------------------------------------------------------

def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_sessions")


def run_daily_registration_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_registration_share(load_sessions(spark, data_dir))


def run_daily_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_success_rate(load_sessions(spark, data_dir))


def run_success_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate_range(load_sessions(spark, data_dir))


def run_session_readout_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_readout_tests(load_sessions(spark, data_dir))


def run_experiment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_plan(load_sessions(spark, data_dir))


def run_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_balance(load_sessions(spark, data_dir))


def run_group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_overlap(load_sessions(spark, data_dir))


def run_covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return covariate_balance(load_sessions(spark, data_dir))


def run_rate_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_difference(load_sessions(spark, data_dir))


def run_sessions_per_user_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_per_user_distribution(load_sessions(spark, data_dir))


def run_experiment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_progress(load_sessions(spark, data_dir))


def run_ab_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    from assay.session import stage_table

    test = stage_table(distinct_sessions(test_rows(load_sessions(spark, data_dir))), "test-sessions")
    return ab_readout(test)


def run_ab_readout_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab_readout_by_user(load_sessions(spark, data_dir))


def run_experiment_stop_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_stop_check(load_sessions(spark, data_dir))


def run_install_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return install_cohort_retention(load_sessions(spark, data_dir))


def run_traffic_daily_users_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_daily_users_by_arm(load_sessions(spark, data_dir))


def run_top_session_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_session_user(load_sessions(spark, data_dir))


def run_session_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_sequence_numbers(load_sessions(spark, data_dir))


def run_page_depth_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_depth_users(load_sessions(spark, data_dir))


def run_approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_users(load_sessions(spark, data_dir))


def run_live_arm_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sessions file through the streaming monitor into a fresh shared folder."""
    from assay.session import scratch_path
    from assay.streaming.arm_monitor import run_arm_monitor

    from assay.sources.readers import table_stream_source

    source, pattern = table_stream_source(spark, data_dir, "app_sessions")
    # A table of many part files is replayed a few dozen files per micro-batch, not one by one.
    return run_arm_monitor(spark, source, scratch_path(spark, "arm-monitor"), file_glob=pattern,
                           files_per_batch=REPLAY_FILES_PER_BATCH)
