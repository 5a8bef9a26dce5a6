"""Ticket reports follow the order files, also after the prepared orders were published."""

from __future__ import annotations

import shutil
import tempfile

from assay.plans import tickets
from assay.session import published_root
from assay.sources import input_state, latest_version
from tests.conftest import data_dir


def test_changed_orders_are_noticed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in tickets.INPUTS:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet")
    whole = tickets.run_prepare_orders(spark, folder).count()
    state = input_state(spark, folder, tickets.INPUTS)
    assert latest_version(spark, published_root(spark, "prepared_orders", folder, state))
    assert "prepared_orders" in tickets.prepared_orders(spark, folder).inputFiles()[0]
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/ticket_orders.parquet")
    orders.where("order_id % 2 = 0").toPandas().to_parquet(f"{folder}/ticket_orders.parquet", coerce_timestamps="us")
    assert input_state(spark, folder, tickets.INPUTS) != state
    reports = [r for r in tickets.run_daily_kpis(spark, folder).collect()]
    fresh = tickets.prepare_orders(*tickets.load(spark, folder))
    assert 0 < fresh.count() < 0.6 * whole
    assert sorted(reports) == sorted(tickets.daily_kpis(tickets.autumn(fresh)).collect())
    again = tickets.run_prepare_orders(spark, folder).count()
    assert again == fresh.count() == tickets.prepared_orders(spark, folder).count()
