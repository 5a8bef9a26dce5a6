"""Table profiles, approximate reports and query plans."""

from __future__ import annotations

import inspect
import math

import duckdb
import pandas as pd
import pytest

from assay.operators.profile import cardinality_profile
from assay.plans import experiment, profiling, tickets
from assay.sources import RAW_TABLES
from tests.conftest import data_dir

FOLDER = "odd"


def test_table_profiles_match_duckdb(spark):
    d = data_dir(FOLDER)
    info = {(r.table_name, r.column_name): r for r in profiling.run_table_info(spark, d).collect()}
    miss = {(r.table_name, r.column_name): r for r in profiling.run_missing_profile(spark, d).collect()}
    card = {(r.table_name, r.column_name): r.distinct_values for r in profiling.run_cardinality_profile(spark, d).collect()}
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = f"{d}/{t}.parquet"
        cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
        total = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
        ranks = []
        for pos, c in enumerate(cols, start=1):
            nn, dist = con.execute(f'SELECT count("{c}"), count(DISTINCT "{c}") FROM \'{path}\'').fetchone()
            assert info[(t, c)].position == pos and info[(t, c)].rows == total and info[(t, c)].non_null == nn
            assert miss[(t, c)].nulls == total - nn
            assert card[(t, c)] == dist
            ranks.append((-(total - nn), pos, c))
        for rank, (_, _, c) in enumerate(sorted(ranks), start=1):
            assert miss[(t, c)].rank == rank


def test_approx_daily_users_error_bounds(spark):
    d = data_dir("sf0.01")
    s = pd.read_parquet(f"{d}/app_sessions.parquet")
    exact = s.groupby(["session_date", "test_group"], dropna=False).user_id.nunique()
    got = {(r.session_date, r.test_group): r.approx_users for r in experiment.run_approx_daily_users(spark, d).collect()}
    errs = []
    for (day, arm), n in exact.items():
        arm = None if isinstance(arm, float) and math.isnan(arm) else arm
        errs.append(abs(got[(pd.Timestamp(day).date(), arm)] - n) / n)
    assert len(errs) == len(got)
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    o = pd.read_parquet(f"{d}/ticket_orders.parquet")
    e = pd.read_parquet(f"{d}/ticket_events.parquet")[["event_id", "event_type_main"]]
    j = o.merge(e, on="event_id", how="left")
    j = j[j.revenue.apply(lambda v: v is not None and math.isfinite(v))]
    for r in tickets.run_approx_revenue_quantiles(spark, d).collect():
        vals = sorted(j[j.event_type_main.isna()].revenue if r.event_type_main is None
                      else j[j.event_type_main == r.event_type_main].revenue)
        n = len(vals)
        lo = sum(v < r.value for v in vals)
        hi = sum(v <= r.value for v in vals)
        assert r.value in vals
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1


def test_distinct_counts_of_odd_numbers(spark):
    longs = [-(2**63), 2**63 - 1, 0, None, 0]
    steps = [-32_768, 32_767, 32_768, 229_375, -32_768]
    rows = spark.createDataFrame(list(zip(longs, steps, [True, None, True, False, None], [None] * 5)), "wide long, narrow int, flag boolean, none int")
    for table, expected in ((rows, [3, 4, 2, 0]), (rows.limit(0), [0, 0, 0, 0])):
        found = {r.column_name: r.distinct_values for r in cardinality_profile({"t": table}).collect()}
        assert found == dict(zip(table.columns, expected))
