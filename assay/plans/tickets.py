"""Ticket sales: order preparation, seasonal mix, daily KPIs, leaderboards and a device test.

``prepare_orders`` is the one shared cleaning plan. It attaches events, merges synonymous
event types, drops non-finite revenue, trims each currency at its own 99th percentile
(taken before de-duplication, as the analysis specifies), merges orders repeated under a new
id, converts tenge to roubles at the rate of the order's own day, and adds month and season.
Reports take its result, usually restricted to autumn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.calendar import WEEKDAYS, is_weekend, iso_weekday, season
from assay.functions.numeric import pct_change, ratio
from assay.operators import experiments as ex
from assay.operators.clean import replace_values
from assay.operators.distributions import box_stats, histogram, whole_number_histogram
from assay.operators.filters import drop_non_finite, trim_quantile_by_segment
from assay.operators.joins import convert_currency as _convert
from assay.operators.profile import duplicate_report, row_loss_audit
from assay.operators.ranking import top_k_with_other, with_position
from assay.operators.ranks import positions
from assay.operators.shares import share_of_total, share_within_group
from assay.session import log_rows, publish_table, published_root, stage_table
from assay.sources import input_state, read_snapshot, read_table, write_snapshot

# Synonymous spellings of one event type, merged onto the first form.
EVENT_TYPE_SYNONYMS = {"theater": "theatre", "standup": "stand-up"}
# Main event types reported as columns of the monthly mix, in report order.
EVENT_TYPES = ("concerts", "theatre", "stand-up", "sport", "exhibitions", "cinema", "other")
BASE_CURRENCY = "rub"
CONVERTIBLE = ("kzt",)
TRIM_QUANTILE = 0.99

PREPARED_COLUMNS = ["order_id", "user_id", "created_dt_msk", "created_ts_msk", "event_id", "event_type_main",
                    "region_name", "service_name", "device_type_canonical", "age_limit", "currency_code",
                    "revenue", "tickets_count", "revenue_rub", "one_ticket_revenue_rub", "month", "season"]


def business_key(orders: DataFrame) -> list[str]:
    """Every order column except the id: orders equal on these are one order."""
    return [c for c in orders.columns if c != "order_id"]


def trimmed_orders(orders: DataFrame, q: float = TRIM_QUANTILE) -> tuple[DataFrame, DataFrame]:
    """Orders with finite revenue, and those also at or below their currency's ``q`` quantile."""
    finite = drop_non_finite(orders, ["revenue"])
    return finite, trim_quantile_by_segment(finite, "revenue", ["currency_code"], q).drop("cutoff")


def merge_repeats(orders: DataFrame) -> DataFrame:
    """Orders equal on the business key become one, keeping the smallest order id."""
    keys = business_key(orders)
    return orders.groupBy(*keys).agg(F.min("order_id").alias("order_id")).select(*orders.columns)


def order_stages(orders: DataFrame, q: float = TRIM_QUANTILE) -> list[tuple[str, DataFrame]]:
    """The row-removing cleaning stages of the preparation, in order."""
    finite, trimmed = trimmed_orders(orders, q)
    return [("raw", orders), ("finite_revenue", finite), ("trim_p99_by_currency", trimmed),
            ("dedup_business_key", merge_repeats(trimmed))]


def enrich_orders(kept: DataFrame, events: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach event type and region, merge type synonyms, convert revenue, add month and season."""
    ev = events.select("event_id", "event_type_main", "region_name")
    joined = kept.join(ev, "event_id", "left")
    joined = replace_values(joined, "event_type_main", EVENT_TYPE_SYNONYMS)
    joined = _convert(joined, rates, "revenue", "currency_code", "created_dt_msk",
                      base=BASE_CURRENCY, convertible=CONVERTIBLE)
    tickets = F.col("tickets_count")
    out = (joined
           .withColumn("one_ticket_revenue_rub",
                       F.when(tickets == 0, F.lit(None).cast("double")).otherwise(F.col("revenue_rub") / tickets))
           .withColumn("month", F.month("created_dt_msk"))
           .withColumn("season", season(F.col("month"))))
    return out.select(*PREPARED_COLUMNS)


def prepare_orders(orders: DataFrame, events: DataFrame, rates: DataFrame, q: float = TRIM_QUANTILE) -> DataFrame:
    """One clean row per kept order, shared by all ticket reports.

    The row-removing stages run on the order columns alone; events and rates attach after
    the table has shrunk. Events are one row per event_id, so the left join keeps row counts,
    and event columns follow from event_id, so de-duplicating before the join is the same as
    after it.
    """
    return enrich_orders(merge_repeats(trimmed_orders(orders, q)[1]), events, rates)


def order_stage_audit(orders: DataFrame, q: float = TRIM_QUANTILE) -> DataFrame:
    return row_loss_audit(order_stages(orders, q))


def write_prepared_orders(prepared: DataFrame, root: str) -> str:
    """Publish the prepared orders as a new version under ``root`` (readers see the newest)."""
    return write_snapshot(prepared, root)


def autumn(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("season") == "autumn")


def convert_currency(orders: DataFrame, rates: DataFrame) -> DataFrame:
    out = _convert(orders, rates, "revenue", "currency_code", "created_dt_msk",
                   base=BASE_CURRENCY, convertible=CONVERTIBLE, found="rate_found")
    return out.select("order_id", "currency_code", "revenue", "revenue_rub", "rate_found")


def trim_revenue_by_currency(orders: DataFrame, q: float = TRIM_QUANTILE) -> DataFrame:
    finite = drop_non_finite(orders, ["revenue"])
    return trim_quantile_by_segment(finite, "revenue", ["currency_code"], q, name="p99").select(
        "order_id", "currency_code", "revenue", "p99")


def orders_days_since_previous(orders: DataFrame) -> DataFrame:
    """Whole days since the same user's previous order (by time, then order id)."""
    o = orders.select("order_id", "user_id", "created_ts_msk", "created_dt_msk")
    p = positions(o, ["user_id"], ["created_ts_msk", "order_id"], carry=["created_dt_msk"])
    return p.select("order_id", "user_id", "created_ts_msk",
                    F.datediff("created_dt_msk", "prev_created_dt_msk").cast("int").alias("days_since_prev"))


def order_duplicate_report(orders: DataFrame) -> DataFrame:
    return duplicate_report(orders, {"all_columns": orders.columns, "business_key": business_key(orders)})


def revenue_histogram(orders: DataFrame, bins: int = 25) -> DataFrame:
    finite = drop_non_finite(orders, ["revenue"])
    return histogram(finite, "revenue", bins, ["currency_code"])


def revenue_box_stats(orders: DataFrame) -> DataFrame:
    """Box-plot numbers of finite order revenue per currency: quartiles, fences, whiskers, outliers."""
    return box_stats(drop_non_finite(orders, ["revenue"]), "revenue", ["currency_code"]).drop("iqr")


def approx_revenue_quantiles(orders: DataFrame, events: DataFrame, qs=(0.25, 0.5, 0.75, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Bounded-memory quantile sketches of revenue per event type (rank error about 1/accuracy)."""
    joined = drop_non_finite(orders.select("event_id", "revenue"), ["revenue"]).join(
        events.select("event_id", "event_type_main"), "event_id", "left")
    agg = joined.groupBy("event_type_main").agg(
        F.percentile_approx("revenue", [float(q) for q in qs], accuracy).alias("__v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("__v").alias("value"))
    return agg.select("event_type_main", F.explode(pairs).alias("__p")).select(
        "event_type_main", F.col("__p.q").alias("q"), F.col("__p.value").alias("value"))


def event_type_mix_by_month(prepared: DataFrame, types=EVENT_TYPES) -> DataFrame:
    t = F.col("event_type_main")
    cols = [F.count_if(t == F.lit(v)).alias(v.replace("-", "_")) for v in types]
    return prepared.groupBy("month").agg(*cols, F.count(F.lit(1)).alias("total"))


def seasonal_mix_shift(prepared: DataFrame, dims=("event_type_main", "device_type_canonical", "age_limit"),
                       base: str = "summer", target: str = "autumn") -> DataFrame:
    """Order shares by category within the base and target seasons, and their percent change."""
    from pyspark.sql import Window

    rows = prepared.filter(F.col("season").isin(base, target))
    stack = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                                for d in dims]))
    long = rows.select(F.col("season"), stack.alias("__s")).select("season", "__s.dimension", "__s.value")
    s = F.col("season")
    counts = long.groupBy("dimension", "value").agg(
        F.count_if(s == base).alias("summer_orders"), F.count_if(s == target).alias("autumn_orders"))
    w = Window.partitionBy("dimension")
    out = (counts.withColumn("summer_share", ratio(F.col("summer_orders"), F.sum("summer_orders").over(w)))
                 .withColumn("autumn_share", ratio(F.col("autumn_orders"), F.sum("autumn_orders").over(w))))
    return out.withColumn("change_pct", pct_change(F.col("summer_share"), F.col("autumn_share")))


def seasonal_ticket_revenue(prepared: DataFrame, base: str = "summer", target: str = "autumn") -> DataFrame:
    """Mean of per-order revenue per ticket (a mean of ratios) by event type and season."""
    s, v = F.col("season"), F.col("one_ticket_revenue_rub")
    out = prepared.filter(s.isin(base, target)).groupBy("event_type_main").agg(
        F.avg(F.when(s == base, v)).alias("summer_mean"), F.avg(F.when(s == target, v)).alias("autumn_mean"))
    return out.withColumn("change_pct", pct_change(F.col("summer_mean"), F.col("autumn_mean")))


def daily_kpis(orders: DataFrame) -> DataFrame:
    """Per day: orders, users, orders per user and revenue per ticket (a ratio of sums)."""
    out = orders.groupBy("created_dt_msk").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("revenue_rub"),
        F.coalesce(F.sum("tickets_count"), F.lit(0)).cast("long").alias("tickets"))
    return out.select("created_dt_msk", "orders", "users", ratio(F.col("orders"), F.col("users")).alias("orders_per_user"),
                      "revenue_rub", "tickets", ratio(F.col("revenue_rub"), F.col("tickets")).alias("revenue_per_ticket"))


def weekday_profile(kpis: DataFrame) -> DataFrame:
    """Unweighted mean of the daily KPIs per weekday, Monday (1) to Sunday (7)."""
    d = F.col("created_dt_msk")
    out = kpis.groupBy(iso_weekday(d).alias("weekday_no")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("orders").alias("mean_orders"), F.avg("users").alias("mean_users"),
        F.avg("orders_per_user").alias("mean_orders_per_user"),
        F.avg("revenue_per_ticket").alias("mean_revenue_per_ticket"))
    names = F.array(*[F.lit(w) for w in WEEKDAYS])
    return out.select(F.col("weekday_no").cast("int"), F.element_at(names, F.col("weekday_no")).alias("weekday"),
                      (F.col("weekday_no") >= 6).alias("is_weekend"), "days", "mean_orders", "mean_users",
                      "mean_orders_per_user", "mean_revenue_per_ticket")


def leaderboard(orders: DataFrame, dim: str, order) -> DataFrame:
    """Events, orders and revenue per value of ``dim`` with shares of the totals and a position.

    Event shares divide by the sum of per-value distinct events, so shares sum to 1 even
    when one event counts under two values.
    """
    agg = orders.filter(F.col(dim).isNotNull()).groupBy(dim).agg(
        F.count_distinct("event_id").alias("events"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("revenue_rub"))
    shared = share_of_total(agg, ["events", "orders", "revenue_rub"],
                            names=["event_share", "order_share", "revenue_share"])
    return with_position(shared, order).withColumn("position", F.col("position").cast("int"))


def region_leaderboard(orders: DataFrame) -> DataFrame:
    return leaderboard(orders, "region_name", [F.col("events").desc(), F.col("orders").desc(), F.col("region_name").asc()])


def partner_leaderboard(orders: DataFrame) -> DataFrame:
    return leaderboard(orders, "service_name", [F.col("revenue_rub").desc(), F.col("service_name").asc()])


def service_revenue_top_other(prepared: DataFrame, k: int = 7) -> DataFrame:
    rev = prepared.filter(F.col("service_name").isNotNull()).groupBy("service_name").agg(
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("revenue_rub"))
    top = top_k_with_other(rev, "service_name", "revenue_rub", k)
    shared = share_of_total(top, ["revenue_rub"], names=["share"])
    return shared.select(F.col("position").cast("int"), "service_name", "revenue_rub", "share")


def preference_transitions(prepared: DataFrame, base: str = "summer", target: str = "autumn") -> DataFrame:
    """How users' favourite event type changes between two seasons.

    A favourite is the type with most orders, the first by name on a tie. It is null in the
    season that a user has no orders in: those who joined or left. ``share`` is that of the
    users with the same ``summer_type``.
    """
    kind, season_name = F.col("event_type_main"), F.col("season")
    counts = prepared.filter(season_name.isin(base, target) & kind.isNotNull()).groupBy("user_id", "event_type_main").agg(
        F.count_if(season_name == base).alias("before"), F.count_if(season_name == target).alias("after"))

    def favourite(orders: str) -> Column:
        return F.min_by(kind, F.when(F.col(orders) > 0, F.struct(-F.col(orders), kind)))

    users = counts.groupBy("user_id").agg(favourite("before").alias("summer_type"), favourite("after").alias("autumn_type"))
    pairs = users.groupBy("summer_type", "autumn_type").agg(F.count(F.lit(1)).alias("users"))
    return share_within_group(pairs, ["summer_type"], "users")


def user_ticket_profile(prepared: DataFrame) -> DataFrame:
    """One row per buyer: orders, spending, first and last day, pace and habits."""
    first, last, orders = F.min("created_dt_msk"), F.max("created_dt_msk"), F.count(F.lit(1))
    return prepared.groupBy("user_id").agg(
        orders.alias("orders"), F.coalesce(F.sum("tickets_count"), F.lit(0)).cast("long").alias("tickets"),
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("revenue_rub"), first.alias("first_order"), last.alias("last_order"),
        F.when(orders > 1, F.datediff(last, first) / (orders - 1)).alias("mean_gap_days"),
        F.mode("event_type_main", deterministic=True).alias("main_event_type"),
        F.mode("device_type_canonical", deterministic=True).alias("main_device"), F.count_distinct("region_name").alias("regions"))


def device_comparison(orders: DataFrame, a: str = "mobile", b: str = "desktop", alpha: float = 0.05) -> DataFrame:
    """Mann-Whitney tests: do ``a`` users order more, and more often, than ``b`` users?

    Ranks read their rows several times, so the orders and the values tested are stored first.
    """
    dev = "device_type_canonical"
    orders = stage_table(orders.select("order_id", "user_id", "created_ts_msk", "created_dt_msk", dev), "compared-orders")
    per_user = stage_table(orders.groupBy(dev, "user_id").agg(F.count(F.lit(1)).alias("orders")).drop("user_id"), "orders-per-user")
    t1 = ex.mann_whitney_u(per_user, "orders", dev, a, b, "greater", alpha).select(
        F.lit("orders_per_user").alias("metric"), *ex.TEST_COLUMNS)
    gaps = positions(orders, ["user_id"], ["created_ts_msk", "order_id"], carry=["created_dt_msk"])
    gaps = stage_table(gaps.select(dev, F.datediff("created_dt_msk", "prev_created_dt_msk").alias("days")).filter(F.col("days").isNotNull()), "order-gaps")
    t2 = ex.mann_whitney_u(gaps, "days", dev, a, b, "less", alpha).select(
        F.lit("days_between_orders").alias("metric"), *ex.TEST_COLUMNS)
    return t1.unionByName(t2)


def device_segment_sizes(orders: DataFrame, a: str = "mobile", b: str = "desktop") -> DataFrame:
    """Distinct users of the two device segments, their shares and the percent gap: whether the
    segments are comparable in size before testing them against each other."""
    return ex.group_balance(orders, "user_id", "device_type_canonical", a, b).select(
        F.col("users_a").alias(f"users_{a}"), F.col("users_b").alias(f"users_{b}"),
        F.col("share_a").alias(f"share_{a}"), F.col("share_b").alias(f"share_{b}"), "gap_pct")


def device_segment_balance(orders: DataFrame, a: str = "mobile", b: str = "desktop",
                           covariates=("age_limit", "event_type_main")) -> DataFrame:
    """Share of each device segment's users per age limit and per event type, so the segments
    can be seen to be alike before comparing their ordering behaviour."""
    dev = "device_type_canonical"
    rows = orders.filter(F.col(dev).isin(a, b))
    return ex.covariate_balance(rows, "user_id", dev, list(covariates)).select(
        "covariate", F.col("test_group").alias("segment"), "value", "users", "share")


# Jobs over a data folder -----------------------------------------------------------------

INPUTS = ("ticket_orders", "ticket_events", "currency_rates")


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, data_dir, name) for name in INPUTS)


def prepared_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared orders: the table published from the present files of ``data_dir``, or else computed anew.

    Either way nothing is written, so a report reads only its columns and seasons. A table made
    from files that have changed since is not used.
    """
    try:
        return read_snapshot(spark, published_root(spark, "prepared_orders", data_dir, input_state(spark, data_dir, INPUTS)))
    except FileNotFoundError:
        return prepare_orders(*load(spark, data_dir))


def run_prepare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the orders, publish the table, and log rows kept by each cleaning stage.

    The trimmed orders are staged once, so the stage counts reuse them instead of
    recomputing the percentile cut.
    """
    # Taken before reading: files that change meanwhile make the published table out of date.
    state = input_state(spark, data_dir, INPUTS)
    orders, events, rates = load(spark, data_dir)
    finite, trimmed = trimmed_orders(orders)
    trimmed = stage_table(trimmed, "trimmed-orders")
    prepared = publish_table(enrich_orders(merge_repeats(trimmed), events, rates), "prepared_orders", data_dir, state)
    log_rows("order stages", row_loss_audit([("raw", orders), ("finite_revenue", finite),
                                             ("trim_p99_by_currency", trimmed), ("dedup_business_key", prepared)]))
    return prepared


def tickets_per_order_histogram(orders: DataFrame, bins: int = 10) -> DataFrame:
    """How many tickets people buy per order, over all raw orders."""
    return whole_number_histogram(orders, "tickets_count", bins)


def run_tickets_per_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets_per_order_histogram(read_table(spark, data_dir, "ticket_orders"))


def run_order_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_stage_audit(read_table(spark, data_dir, "ticket_orders"))


def run_convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_currency(read_table(spark, data_dir, "ticket_orders"), read_table(spark, data_dir, "currency_rates"))


def run_trim_revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_revenue_by_currency(read_table(spark, data_dir, "ticket_orders"))


def run_orders_days_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_days_since_previous(read_table(spark, data_dir, "ticket_orders"))


def run_order_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_duplicate_report(read_table(spark, data_dir, "ticket_orders"))


def run_revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_histogram(read_table(spark, data_dir, "ticket_orders"))


def run_revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_box_stats(read_table(spark, data_dir, "ticket_orders"))


def run_approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_revenue_quantiles(read_table(spark, data_dir, "ticket_orders"),
                                    read_table(spark, data_dir, "ticket_events"))


def run_event_type_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_type_mix_by_month(prepared_orders(spark, data_dir))


def run_seasonal_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_mix_shift(prepared_orders(spark, data_dir))


def run_seasonal_ticket_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_ticket_revenue(prepared_orders(spark, data_dir))


def run_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_kpis(autumn(prepared_orders(spark, data_dir)))


def run_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_profile(daily_kpis(autumn(prepared_orders(spark, data_dir))))


def run_region_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_leaderboard(autumn(prepared_orders(spark, data_dir)))


def run_partner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_leaderboard(autumn(prepared_orders(spark, data_dir)))


def run_service_revenue_top_other(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_revenue_top_other(prepared_orders(spark, data_dir))


def run_preference_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return preference_transitions(prepared_orders(spark, data_dir))


def run_user_ticket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all buyers and publish the table."""
    return publish_table(user_ticket_profile(prepared_orders(spark, data_dir)), "user_ticket_profile", data_dir)


def run_device_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_segment_sizes(autumn(prepared_orders(spark, data_dir)))


def run_device_segment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_segment_balance(autumn(prepared_orders(spark, data_dir)))


def run_device_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_comparison(autumn(prepared_orders(spark, data_dir)))
