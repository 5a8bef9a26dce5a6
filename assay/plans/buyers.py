"""Reports on ticket buyers and dashboards over the prepared orders."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.functions.numeric import ratio
from assay.operators.common import attach_global, join_null_safe
from assay.operators.recommend import recommend
from assay.plans.tickets import INPUTS, load, prepare_orders, prepared_orders
from assay.session import publish_table, stage_table
from assay.sources import input_state

DASHBOARD = ("month", "event_type_main", "region_name", "device_type_canonical")


def second_order_curve(orders: DataFrame) -> DataFrame:
    """How soon new buyers order again, by the device of their first order (Kaplan-Meier).

    Buyers without a second order count as long as the data follows them. A buyer's orders are
    first summed up by day, so a window holds a row per day at most.
    """
    days = orders.groupBy("user_id", "created_dt_msk").agg(
        F.count("*").alias("n"), F.min(F.struct("created_ts_msk", "order_id", F.col("device_type_canonical").alias("device"))).alias("first"))
    along = Window.partitionBy("user_id").orderBy("created_dt_msk")
    firsts = (days.withColumn("next", F.when(F.col("n") > 1, F.col("created_dt_msk")).otherwise(F.lead("created_dt_msk").over(along)))
              .withColumn("place", F.row_number().over(along)).where("place = 1"))
    followed = attach_global(firsts, orders.agg(F.max("created_dt_msk").alias("last")))
    ended = followed.groupBy(F.col("first.device").alias("device"), F.datediff(F.coalesce("next", "last"), "created_dt_msk").alias("day_no")).agg(
        F.count("*").alias("users"), F.count("next").alias("returned"))
    later = Window.partitionBy("device").orderBy(F.desc("day_no"))
    until = Window.partitionBy("device").orderBy("day_no").rowsBetween(Window.unboundedPreceding, 0)
    rows = ended.withColumn("at_risk", F.sum("users").over(later)).where("returned > 0")
    return rows.select("device", "day_no", "at_risk", "returned", (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(until)).alias("returned_share"))


def by_subset(rows: DataFrame) -> DataFrame:
    """Each row once per subset of the dashboard's dimensions, named by ``dims``; the others are null."""
    subsets = [c for n in range(len(DASHBOARD) + 1) for c in combinations(DASHBOARD, n)]
    kept = [F.struct(F.lit(i).alias("subset"), *[(F.col(c) if c in subset else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in DASHBOARD])
            for i, subset in enumerate(subsets, 1)]
    return rows.select(*[c for c in rows.columns if c not in DASHBOARD], F.explode(F.array(*kept)).alias("x")).select("*", "x.*").drop("x")


def subset_name(subset: Column) -> Column:
    names = ["+".join(c) or "all" for n in range(len(DASHBOARD) + 1) for c in combinations(DASHBOARD, n)]
    return F.element_at(F.array(*[F.lit(name) for name in names]), subset)


def ticket_dashboard_cube(orders: DataFrame) -> DataFrame:
    """Ticket figures for every combination of month, event type, region and device, and of any subset of them.

    ``dims`` names the subset; the other dimensions are null. The row over all orders always exists.
    """
    rows = stage_table(orders.select(*DASHBOARD, "user_id", "event_id", "tickets_count", "revenue_rub"), "dashboard-orders")
    cells = stage_table(rows.groupBy(*DASHBOARD).agg(F.count("*").alias("orders"), F.sum("tickets_count").alias("tickets"), F.sum("revenue_rub").alias("revenue_rub"))
                        .withColumn("cell", F.monotonically_increasing_id()), "dashboard-cells")
    # An aggregate without rows gives the row over all orders if there are none.
    none = rows.limit(0).agg(F.count("*").alias("orders")).select("orders", F.lit(1).alias("subset"))
    parts = stage_table(by_subset(cells).unionByName(none, allowMissingColumns=True).groupBy("subset", *DASHBOARD).agg(
        *[F.sum(c).alias(c) for c in ("orders", "tickets", "revenue_rub")], F.collect_list("cell").alias("cells"))
        .withColumn("part", F.monotonically_increasing_id()), "dashboard-parts")
    within = parts.select("part", F.explode("cells").alias("cell")).groupBy("cell").agg(F.collect_list("part").alias("parts"))
    # Named, so that Spark doesn't merge tasks whose rows are few only until they are multiplied.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = join_null_safe(rows, cells.select(*DASHBOARD, "cell"), DASHBOARD)

    def distinct(column: str, name: str) -> DataFrame:
        """Rows of one user (or event) lie in one task, so they are multiplied by subset and merged again without a shuffle."""
        once = placed.select(column, "cell").distinct().repartition(tasks, column).join(F.broadcast(within), "cell")
        return once.select(column, F.explode("parts").alias("part")).groupBy(column, "part").agg(F.lit(1)).groupBy("part").agg(F.count(column).alias(name))

    found = parts.join(distinct("user_id", "users"), "part", "left").join(distinct("event_id", "events"), "part", "left")
    counts = ("orders", "users", "events", "tickets")
    filled = found.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in counts}).withColumn("revenue_rub", F.coalesce("revenue_rub", F.lit(0.0)))
    return filled.select(subset_name(F.col("subset")).alias("dims"), *DASHBOARD, *counts, "revenue_rub", ratio(F.col("revenue_rub"), F.col("tickets")).alias("revenue_per_ticket"))


def event_recommendations(orders: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` events for each buyer that buyers of the same events also ordered.

    Events are as similar as the share of common buyers among all buyers of either.
    """
    bought = stage_table(orders.select(F.col("user_id").alias("person"), F.col("event_id").cast("long").alias("item")).distinct(), "buyers-events")
    return recommend(bought, k).select(F.col("person").alias("user_id"), "position", F.col("item").alias("event_id"), "score", F.col("because").alias("because_event_id"))


def month_totals(prepared: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month."""
    return prepared.groupBy(F.trunc("created_dt_msk", "month").alias("month_start")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("revenue_rub"))


def restate(totals: DataFrame) -> DataFrame:
    """Beside each delivery's monthly totals, those of the delivery before.

    ``totals`` has ``delivery`` (numbered from 1), ``delivered_until`` and the columns of
    ``month_totals``.
    """
    before = totals.select((F.col("delivery") + 1).alias("delivery"), "month_start", F.col("orders").alias("previous_orders"), F.col("revenue_rub").alias("previous_revenue_rub"))
    return totals.join(before, ["delivery", "month_start"], "left").select(
        "delivered_until", "month_start", "orders", "revenue_rub", "previous_orders", "previous_revenue_rub")


# Jobs over a data folder -----------------------------------------------------------------

def run_second_order_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_order_curve(prepared_orders(spark, data_dir))


def run_ticket_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish the dashboard table."""
    return publish_table(ticket_dashboard_cube(prepared_orders(spark, data_dir)), "ticket_dashboard", data_dir)


def run_event_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish the recommendations."""
    return publish_table(event_recommendations(prepared_orders(spark, data_dir)), "event_recommendations", data_dir)


def run_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the orders delivered until each month's end anew, publishing each delivery in place of the last.

    The last delivery holds all orders, so it is published as the prepared orders of the folder's
    present files, which ticket reports then find.
    """
    state = input_state(spark, data_dir, INPUTS)
    orders, events, rates = load(spark, data_dir)
    ends = [r[0] for r in orders.where("created_dt_msk IS NOT NULL").select(F.last_day("created_dt_msk").alias("until")).distinct().orderBy("until").collect()]
    totals = spark.createDataFrame([], "delivery int, delivered_until date, month_start date, orders long, revenue_rub double")
    for i, until in enumerate(ends, 1):
        last = i == len(ends)
        delivered = prepare_orders(orders if last else orders.where(F.col("created_dt_msk") <= F.lit(until)), events, rates)
        published = publish_table(delivered, "prepared_orders" if last else "delivered_orders", data_dir, state)
        totals = totals.unionAll(month_totals(published).where("month_start IS NOT NULL").select(F.lit(i), F.lit(until), "month_start", "orders", "revenue_rub"))
    return restate(stage_table(totals, "delivered-months"))
