"""Reports with p-values against plain-Python computations on the same tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from assay.plans import experiment, tickets
from tests import reference_stats as ref
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def close(a, b, rel=1e-6, abs_tol=1e-9):
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ab_readout(spark, folder):
    d = data_dir(folder)
    s = pd.read_parquet(f"{d}/app_sessions.parquet")
    s = s[s.test_group.isin(["A", "B"])].drop_duplicates("session_id")
    s["success"] = (s.page_counter.fillna(0) >= 4).astype(float)
    got = {r.test: r for r in experiment.run_ab_readout(spark, d).collect()}
    arms = {g: part for g, part in s.groupby("test_group")}
    users = {g: p.groupby("session_date").user_id.nunique().astype(float).tolist() for g, p in arms.items()}
    t, dof = ref.student(users["A"], users["B"])
    r = got["traffic_t"]
    assert close(r.statistic, t) and close(r.p_value, 2 * ref.t_cdf(-abs(t), dof))
    rates = {g: p.groupby("session_date").success.mean().tolist() for g, p in arms.items()}
    u, p = ref.mann_whitney(rates["A"], rates["B"], "less")
    r = got["mann_whitney_daily_rate"]
    assert close(r.statistic, u) and close(r.p_value, p) and r.n_a == len(rates["A"])
    flags = {g: p.success.tolist() for g, p in arms.items()}
    t, dof = ref.student(flags["A"], flags["B"])
    r = got["student_t_sessions"]
    assert close(r.statistic, t) and close(r.p_value, ref.t_cdf(t, dof), rel=1e-5, abs_tol=1e-12)
    xa, xb, na, nb = sum(flags["A"]), sum(flags["B"]), len(flags["A"]), len(flags["B"])
    pool = (xa + xb) / (na + nb)
    z = (xa / na - xb / nb) / math.sqrt(pool * (1 - pool) * (1 / na + 1 / nb))
    r = got["proportions_z"]
    assert close(r.statistic, z) and close(r.p_value, ref.norm_cdf(z), rel=1e-6, abs_tol=1e-12)
    assert (r.n_a, r.n_b) == (na, nb) and r.reject == (r.p_value < 0.05)


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_comparison(spark, folder):
    d = data_dir(folder)
    o = tickets.prepared_orders(spark, d).filter("season = 'autumn'").toPandas()
    got = {r.metric: r for r in tickets.run_device_comparison(spark, d).collect()}
    per_user = o.groupby(["device_type_canonical", "user_id"]).size()
    a, b = per_user["mobile"].tolist(), per_user["desktop"].tolist()
    u, p = ref.mann_whitney(a, b, "greater")
    r = got["orders_per_user"]
    assert close(r.statistic, u) and close(r.p_value, p, abs_tol=1e-12)
    o = o.sort_values(["user_id", "created_ts_msk", "order_id"])
    o["prev"] = o.groupby("user_id").created_dt_msk.shift()
    gaps = o.dropna(subset=["prev"])
    days = (pd.to_datetime(gaps.created_dt_msk) - pd.to_datetime(gaps.prev)).dt.days
    a = days[gaps.device_type_canonical == "mobile"].tolist()
    b = days[gaps.device_type_canonical == "desktop"].tolist()
    u, p = ref.mann_whitney(a, b, "less")
    r = got["days_between_orders"]
    assert close(r.statistic, u) and close(r.p_value, p, abs_tol=1e-12) and (r.n_a, r.n_b) == (len(a), len(b))


@pytest.mark.parametrize("folder", FOLDERS)
def test_readout_by_user(spark, folder):
    s = pd.read_parquet(f"{data_dir(folder)}/app_sessions.parquet")
    s = s[s.test_group.isin(["A", "B"])].drop_duplicates("session_id")
    s["success"] = (s.page_counter.fillna(0) >= 4).astype(float)
    got = experiment.run_ab_readout_by_user(spark, data_dir(folder)).first()
    rates, variance = [], 0.0
    for arm in "AB":
        units = s[s.test_group == arm].groupby("user_id").success.agg(["count", "sum"])
        n, m = len(units), units["count"].sum()
        rates.append(units["sum"].sum() / m)
        variance += n / (n - 1) * ((units["sum"] - rates[-1] * units["count"]) ** 2).sum() / m ** 2
        assert got[f"users_{arm.lower()}"] == n and close(got[f"rate_{arm.lower()}"], rates[-1])
    z = (rates[0] - rates[1]) / math.sqrt(variance)
    assert close(got.std_error, math.sqrt(variance)) and close(got.statistic, z)
    assert close(got.p_value, math.erfc(-z / math.sqrt(2)) / 2) and got.reject == (got.p_value < 0.05)


def test_readout_by_user_gives_no_verdict_without_spread_or_users(spark):
    schema = "session_id string, user_id string, test_group string, page_counter int"
    # Every user succeeds in one of three sessions, so each arm's rate is exactly a third.
    alike = [(f"{g}{u}{i}", f"{u}", g, 5 if i % 3 == 0 else 1) for g in "AB" for u in range(7) for i in range(3 * (u + 1))]
    row = experiment.ab_readout_by_user(spark.createDataFrame(alike, schema)).first()
    assert (row.users_a, row.users_b, row.std_error) == (7, 7, 0.0) and close(row.rate_a, 1 / 3)
    assert row.statistic is None and row.p_value is None and row.reject is None
    row = experiment.ab_readout_by_user(spark.createDataFrame(alike[:3], schema)).first()
    assert tuple(row) == (1, 0, 1 / 3, None, None, None, None, None)
