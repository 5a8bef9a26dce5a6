"""Food venues: preparation, market profiles by category and district, chains, phi-K.

``prepare_venues`` joins venue facts with price texts, merges venues that differ only by case
or outer spaces of name and address (keeping the smallest id), flags round-the-clock venues
and parses the average bill. Reports take its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.numeric import ratio
from assay.functions.text import contains_all, fold_key, range_midpoint
from assay.operators.common import join_null_safe
from assay.operators.distributions import box_stats, describe, histogram_by
from assay.operators.phik import phik_matrix
from assay.operators.ranking import top_k
from assay.operators.ranks import group_mode, keep_first, stacked_quantiles
from assay.operators.shares import share_of_total, share_within_group
from assay.session import log_rows, publish_table, stage_table
from assay.sources import read_table, write_snapshot

# Bill text prefixes: the average bill and the price of a cup of cappuccino.
BILL_PREFIX = "Средний счёт"
COFFEE_PREFIX = "Цена чашки капучино"
# Both words appear in the opening hours of a venue open round the clock every day.
ROUND_THE_CLOCK_TERMS = ("ежедневно", "круглосуточно")

PREPARED_COLUMNS = ["id", "name", "name_key", "address_key", "category", "district", "hours", "rating", "chain",
                    "seats", "price", "avg_bill", "middle_avg_bill", "is_24_7"]


def bill_midpoints(prices: DataFrame) -> DataFrame:
    bill = F.col("avg_bill")
    return prices.select("id", range_midpoint(bill, BILL_PREFIX).alias("middle_avg_bill"),
                         range_midpoint(bill, COFFEE_PREFIX).alias("middle_coffee_cup"))


def with_keys(venues: DataFrame) -> DataFrame:
    return venues.withColumn("name_key", fold_key(F.col("name"))).withColumn("address_key", fold_key(F.col("address")))


def prepare_venues(venues: DataFrame, prices: DataFrame) -> DataFrame:
    joined = venues.join(prices.select("id", "price", "avg_bill"), "id", "left")
    keyed = with_keys(joined)
    kept = keep_first(keyed, ["name_key", "address_key"], [F.col("id")])
    out = (kept.withColumn("middle_avg_bill", range_midpoint(F.col("avg_bill"), BILL_PREFIX))
               .withColumn("is_24_7", contains_all(F.col("hours"), ROUND_THE_CLOCK_TERMS)))
    return out.select(*PREPARED_COLUMNS)


def write_prepared_venues(prepared: DataFrame, root: str) -> str:
    return write_snapshot(prepared, root)


def venue_case_duplicates(venues: DataFrame) -> DataFrame:
    """Venues whose name and address repeat once case and outer spaces are ignored.

    The id list is the requested output; it holds one group's ids, which for true
    duplicates are a handful of rows.
    """
    keyed = with_keys(venues)
    out = keyed.groupBy("name_key", "address_key").agg(
        F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("id")).alias("ids"),
        F.count_distinct("name").alias("distinct_names"))
    return out.filter(F.col("rows") > 1)


def venue_profile(prepared: DataFrame, dim: str) -> DataFrame:
    """Count, share, chain split, rating mode/median/mean, median seats and median bill per ``dim``."""
    base = prepared.groupBy(dim).agg(
        F.count(F.lit(1)).alias("venues"), F.count_if(F.col("chain") == 1).alias("chain_venues"),
        F.avg("rating").alias("rating_mean"))
    base = share_of_total(base, ["venues"], names=["share"]).withColumn(
        "chain_share", ratio(F.col("chain_venues"), F.col("venues")))
    mode = group_mode(prepared, "rating", [dim], "rating_mode")
    medians = stacked_quantiles(prepared, ["rating", "seats", "middle_avg_bill"], 0.5, [dim],
                                names=["rating_median", "seats_median", "bill_median"])
    out = base
    for part in (mode, medians):
        out = join_null_safe(out, part, [dim], "left")
    return out.select(dim, "venues", "share", "chain_venues", "chain_share", F.col("rating_mode").cast("double"),
                      "rating_median", "rating_mean", "seats_median", "bill_median")


def top_chains(prepared: DataFrame, k: int = 15, default: str = "other") -> DataFrame:
    """Largest chains by venue count, their mean rating, and the category of the first
    same-named venue (smallest id, chain or not)."""
    chains = prepared.filter(F.col("chain") == 1).groupBy("name_key").agg(
        F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("rating_mean"))
    top = top_k(chains, [F.col("venues").desc(), F.col("name_key").asc()], k)
    first_cat = prepared.groupBy(F.lower("name_key").alias("name_key")).agg(
        F.min_by("category", "id").alias("category"))
    out = top.join(first_cat, "name_key", "left").withColumn("category", F.coalesce("category", F.lit(default)))
    return out.select(F.col("position").cast("int"), "name_key", "venues", "rating_mean", "category")


def category_chain_crosstab(prepared: DataFrame) -> DataFrame:
    c = F.col("chain")
    out = prepared.filter(c.isNotNull()).groupBy("category").agg(
        F.count_if(c == 0).alias("independent"), F.count_if(c == 1).alias("chained"))
    return out.withColumn("chained_share", ratio(F.col("chained"), F.col("independent") + F.col("chained")))


def rating_describe_by_category(prepared: DataFrame) -> DataFrame:
    return describe(prepared, "rating", ["category"])


def seats_histogram_by_category(venues: DataFrame, bins: int = 20) -> DataFrame:
    return histogram_by(venues, "seats", ["category"], bins)


def seats_describe_by_category(prepared: DataFrame) -> DataFrame:
    """Eight-number summary of seats per category."""
    return describe(prepared, "seats", ["category"])


def bill_describe_by_district(prepared: DataFrame) -> DataFrame:
    """Eight-number summary of the average-bill midpoint per district."""
    return describe(prepared, "middle_avg_bill", ["district"])


def district_category_mix(prepared: DataFrame) -> DataFrame:
    """Venues per category inside each district, with the category's share of the district:
    which kinds of venue the central district (or any other) is made of."""
    counts = prepared.groupBy("district", "category").agg(F.count(F.lit(1)).alias("venues"))
    return share_within_group(counts, ["district"], "venues")


def seats_box_stats(prepared: DataFrame) -> DataFrame:
    """Box-plot numbers of seats per category: where the few very large venues sit."""
    return box_stats(prepared, "seats", ["category"]).drop("iqr")


def bill_box_stats_by_district(prepared: DataFrame) -> DataFrame:
    """Box-plot numbers of the average-bill midpoint per district, the outlier check behind
    comparing districts by median rather than mean."""
    return box_stats(prepared, "middle_avg_bill", ["district"]).drop("iqr")


def venue_phik_matrix(prepared: DataFrame) -> DataFrame:
    cols = ["category", "district", "chain", "is_24_7", "rating", "seats", "middle_avg_bill"]
    return phik_matrix(prepared, cols, ["rating", "seats", "middle_avg_bill"])


# Jobs over a data folder -----------------------------------------------------------------

def _prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_venues(read_table(spark, data_dir, "venues"), read_table(spark, data_dir, "venue_prices"))


def prepared_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared venues, staged once in the shared folder for the reports that read them."""
    return stage_table(_prepare(spark, data_dir), "prepared-venues")


def run_prepare_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the venues, log the case duplicates merged, publish the table."""
    log_rows("venues merged as case duplicates",
             venue_case_duplicates(read_table(spark, data_dir, "venues")).agg(
                 F.count(F.lit(1)).alias("groups"), F.sum(F.col("rows") - 1).alias("rows_merged")))
    return publish_table(_prepare(spark, data_dir), "prepared_venues", data_dir)


def run_bill_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_midpoints(read_table(spark, data_dir, "venue_prices"))


def run_venue_case_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return venue_case_duplicates(read_table(spark, data_dir, "venues"))


def run_venue_profile_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return venue_profile(prepared_venues(spark, data_dir), "category")


def run_venue_profile_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return venue_profile(prepared_venues(spark, data_dir), "district")


def run_top_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_chains(prepared_venues(spark, data_dir))


def run_category_chain_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_chain_crosstab(_prepare(spark, data_dir))


def run_rating_describe_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_describe_by_category(prepared_venues(spark, data_dir))


def run_seats_histogram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return seats_histogram_by_category(read_table(spark, data_dir, "venues"))


def run_seats_describe_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return seats_describe_by_category(prepared_venues(spark, data_dir))


def run_bill_describe_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_describe_by_district(prepared_venues(spark, data_dir))


def run_district_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_category_mix(_prepare(spark, data_dir))


def run_seats_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return seats_box_stats(prepared_venues(spark, data_dir))


def run_bill_box_stats_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_box_stats_by_district(prepared_venues(spark, data_dir))


def run_venue_phik_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return venue_phik_matrix(prepared_venues(spark, data_dir))
