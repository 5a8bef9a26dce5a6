"""Session tests, rate range, relation audit, tickets per order and funding of free acquisitions."""

from __future__ import annotations

from datetime import date

import pytest

from assay.operators import common
from assay.operators.distributions import box_stats, whole_number_histogram
from assay.operators.profile import relation_audit
from assay.plans import experiment, startups, tickets
from tests.conftest import data_dir

SESSIONS = "session_id string, user_id string, session_date date, page_counter int, test_group string"


def sessions(spark, rows):
    """Made-up sessions: (day of the month, pages, arm), one user each."""
    return spark.createDataFrame([(str(i), str(i), date(2025, 10, d), p, g) for i, (d, p, g) in enumerate(rows)], SESSIONS)


def test_success_rate_range(spark):
    rows = [(1, 4, None), (1, 1, None), (2, 5, None), (3, 4, None), (4, 1, None), (4, None, None), (5, 2, None), (6, 9, "A")]
    r = experiment.success_rate_range(sessions(spark, rows)).first()
    assert tuple(r) == (5, 0.0, date(2025, 10, 4), 1.0, date(2025, 10, 2))
    assert tuple(experiment.success_rate_range(sessions(spark, rows[-1:])).first()) == (0, None, None, None, None)


def test_session_readout_tests(spark):
    rows = [(1, 4, "A"), (1, 1, "A"), (2, 4, "A"), (1, 4, "B"), (2, 4, "B"), (2, 5, "B"), (2, 1, "B"), (3, 4, None)]
    found = {r.test: r for r in experiment.session_readout_tests(sessions(spark, rows)).collect()}
    t, u = found["traffic_t_sessions"], found["mann_whitney_sessions"]
    # Sessions per day: 2 and 1 against 1 and 3.
    assert (t.n_a, t.n_b, t.mean_a, t.mean_b) == (2, 2, 1.5, 2.0) and t.statistic == pytest.approx(-0.5 / (1.25 * 1.0) ** 0.5)
    # Flags 1, 0, 1 against 1, 1, 1, 0: mid-ranks 1.5 for the zeros and 5 for the ones.
    assert (u.n_a, u.n_b) == (3, 4) and u.statistic == pytest.approx(5 + 1.5 + 5 - 6)
    for few in (rows[:2], rows[-1:]):
        empty = experiment.session_readout_tests(sessions(spark, few)).collect()
        assert len(empty) == 2 and all(r.statistic is None and r.reject is None and r.n_b == 0 for r in empty)


def test_relation_audit_counts_pairs_without_joining(spark):
    child = spark.createDataFrame([(k,) for k in ["a", "a", "b", "x", None, None]], "k string")
    parent = spark.createDataFrame([(k,) for k in ["a", "a", "a", "b", "c", None]], "k string")
    assert tuple(relation_audit(child, parent, "k", "k").first()) == (6, 2, 1, 1, 2, 7)
    assert tuple(relation_audit(child.where("false"), parent.where("false"), "k", "k").first()) == (0,) * 6


def test_whole_number_bins_have_exact_edges(spark):
    for values in ([1, 2, 2, 6], [0, 3, 7, 10, 30], [4, 4]):
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "n int")
        found = whole_number_histogram(df, "n", 10).orderBy("bin").collect()
        lo, hi = min(values), max(values)
        expected = [0] * 10
        for v in values:
            expected[min(9, (v - lo) * 10 // (hi - lo)) if hi > lo else 5] += 1
        assert [r["count"] for r in found] == expected and [r.bin for r in found] == list(range(1, 11))
        assert (found[0].lo, found[-1].hi) == ((lo, hi) if hi > lo else (lo - 0.5, hi + 0.5))
    assert whole_number_histogram(df.where("false"), "n", 10).count() == 0
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/ticket_orders.parquet")
    assert sum(r["count"] for r in tickets.tickets_per_order_histogram(orders).collect()) == orders.count()


def test_free_acquisitions_funding_counts_the_listed_companies(spark):
    for folder in ("sf0.001", "sf0.01"):
        listed = startups.run_free_acquisitions(spark, data_dir(folder)).toPandas().funding_total
        found = startups.run_free_acquisitions_funding(spark, data_dir(folder)).first()
        assert found["count"] == len(listed)
        if len(listed):
            assert found["median"] == pytest.approx(listed.median()) and found["max"] == listed.max()


def test_group_values_are_attached_without_shuffling_the_rows(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id % 3 as g", "cast(id as double) as v")
    few = box_stats(df, "v", ["g"]).orderBy("g").collect()
    attached = common.join_null_safe(df, common.held_groups(df.groupBy("g").count(), ["g"]), ["g"])
    plan = attached._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    monkeypatch.setattr(common, "BROADCAST_GROUPS", 2)
    assert box_stats(df, "v", ["g"]).orderBy("g").collect() == few


def test_reports_read_the_published_orders(spark):
    folder, columns = data_dir("sf0.001"), ["created_dt_msk", "orders", "users", "tickets"]
    before = tickets.run_daily_kpis(spark, folder).select(*columns).orderBy(*columns).collect()
    tickets.run_prepare_orders(spark, folder)
    published = tickets.prepared_orders(spark, folder)
    assert all("prepared_orders" in f for f in published.inputFiles())
    plan = tickets.autumn(published).select("order_id")._jdf.queryExecution().executedPlan().toString()
    assert "autumn" in plan.split("PushedFilters")[1]
    assert tickets.run_daily_kpis(spark, folder).select(*columns).orderBy(*columns).collect() == before
