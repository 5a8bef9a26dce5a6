"""Restated revenue and the daily stop check, against the reports they repeat."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from assay.plans import buyers, tickets
from tests.conftest import data_dir


def test_each_delivery_is_prepared_on_its_own(spark):
    folder = data_dir("sf0.01")
    orders, events, rates = tickets.load(spark, folder)
    found = buyers.run_revenue_restatements(spark, folder).collect()
    ends = sorted({r["delivered_until"] for r in found})
    assert ends == [date(2024, 6, 30), date(2024, 7, 31), date(2024, 8, 31), date(2024, 9, 30), date(2024, 10, 31)]
    totals = {}
    for until in ends[-2:]:
        prepared = tickets.prepare_orders(orders.where(F.col("created_dt_msk") <= until), events, rates)
        totals[until] = {r["month"]: (r["n"], r["rub"]) for r in prepared.groupBy("month").agg(F.count("*").alias("n"), F.sum("revenue_rub").alias("rub")).collect()}
    for r in found:
        if r["delivered_until"] in totals:
            assert (r["orders"], r["revenue_rub"]) == pytest.approx(totals[r["delivered_until"]][r["month_start"].month])
        if r["delivered_until"] == ends[-1] and r["month_start"] < date(2024, 10, 1):
            assert (r["previous_orders"], r["previous_revenue_rub"]) == pytest.approx(totals[ends[-2]][r["month_start"].month])
        assert (r["previous_orders"] is None) == (r["month_start"].month == r["delivered_until"].month)
    assert Counter(r["delivered_until"] for r in found) == {end: i for i, end in enumerate(ends, 1)}
    # The last delivery is what the ticket reports read.
    assert tickets.prepared_orders(spark, folder).count() == sum(n for n, _ in totals[ends[-1]].values())


@pytest.mark.parametrize("report", [buyers.ticket_dashboard_cube, tickets.device_comparison])
def test_reports_prepare_their_orders_once(spark, report):
    """Preparing orders costs more than most reports on them."""
    orders, read = tickets.prepare_orders(*tickets.load(spark, data_dir("sf0.001"))), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    report(orders.mapInArrow(counted, orders.schema)).collect()
    assert read.value == orders.count()
