"""Startups: repair the pre-joined company-and-round export, then funding, staff and deals.

The raw export repeats company columns on every round row. ``split_companies`` and
``split_rounds`` cut it into one row per company and one row per round; the reports work on
those, on acquisitions de-duplicated per buyer and target, and on people and education.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.functions.bins import cut_ordinal
from assay.functions.numeric import ratio
from assay.functions.text import fold_key
from assay.operators.clean import downcast_plan
from assay.operators.common import attach_global
from assay.operators.distributions import box_stats, describe, histogram, outlier_fences
from assay.operators.joins import join_aggregated
from assay.operators.profile import join_key_audit, row_loss_audit
from assay.operators.ranking import top_k
from assay.operators.ranks import exact_quantiles, keep_first, sort_key
from assay.session import log_rows, publish_table, stage_table
from assay.sources import read_table, write_snapshot

COMPANY_FIRST, COMPANY_LAST = "company_id", "milestones"
ROUND_FIRST, ROUND_LAST = "funding_round_id", "is_last_round"
# Acquisition price bands, half-open [lo, hi).
PRICE_EDGES = (0.0, 1.0, 2.0, 1e6, 1e8, 3e12)
PRICE_BANDS = ("zero", "one", "under_1m", "1m_100m", "over_100m")
# Company staff-size bands, half-open [lo, hi).
STAFF_EDGES = (1.0, 8.0, 12.0, 400.0)
STAFF_BANDS = ("small", "medium", "large")


def _part(raw: DataFrame, first: str, last: str) -> DataFrame:
    cols = raw.columns[raw.columns.index(first): raw.columns.index(last) + 1]
    return raw.select(*cols).dropna(how="all")


def _one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key; rows of a key are copies, so the smallest row represents them."""
    return keep_first(df, [key], [F.struct(*[F.col(c) for c in df.columns if c != key])])


def split_companies(raw: DataFrame) -> DataFrame:
    part = _one_per_key(_part(raw, COMPANY_FIRST, COMPANY_LAST), COMPANY_FIRST)
    return (part.withColumn("founded_at", F.col("founded_at").try_cast("date"))
                .withColumn("closed_at", F.col("closed_at").try_cast("date")))


def _rounds_raw(raw: DataFrame) -> DataFrame:
    """One row per company and round, ``funded_at`` still as text. Rows of a round can differ; the
    one that sorts first stays, whatever order the export is in."""
    part = _part(raw, ROUND_FIRST, ROUND_LAST).withColumn("__day", F.col("funded_at").try_cast("date"))
    by = ["__day", "funding_round_type", "raised_amount", "participants", "is_first_round", "is_last_round", "funded_at"]
    return keep_first(part, ["company_id_2", "funding_round_id"], [k for c in by for k in sort_key(part, c)]).drop("__day")


def split_rounds(raw: DataFrame) -> DataFrame:
    return _rounds_raw(raw).withColumn("funded_at", F.col("funded_at").try_cast("date"))


def split_audit(raw: DataFrame) -> DataFrame:
    """Rows kept by each step of the split, per half: all-null halves dropped, repeated keys merged."""
    companies = row_loss_audit([("raw", raw), ("company_part_not_null", _part(raw, COMPANY_FIRST, COMPANY_LAST)),
                                ("one_row_per_company", split_companies(raw))])
    rounds = row_loss_audit([("raw", raw), ("round_part_not_null", _part(raw, ROUND_FIRST, ROUND_LAST)),
                             ("one_row_per_round", _rounds_raw(raw))])
    return (companies.select(F.lit("companies").alias("part"), "*")
            .unionByName(rounds.select(F.lit("rounds").alias("part"), "*")))


def write_split(raw: DataFrame, companies_root: str, rounds_root: str) -> tuple[str, str]:
    return write_snapshot(split_companies(raw), companies_root), write_snapshot(split_rounds(raw), rounds_root)


def funding_by_year(raw: DataFrame, min_rounds: int = 50) -> DataFrame:
    """Round count and median raised amount per year of the raw funded_at text."""
    rounds = _rounds_raw(raw).filter(F.col("funded_at").isNotNull()).withColumn(
        "year", F.split_part(F.col("funded_at"), F.lit("-"), F.lit(1)).try_cast("int"))
    rounds = stage_table(rounds.filter(F.col("raised_amount").isNotNull()).select("year", "raised_amount"), "round-amounts")
    q = exact_quantiles(rounds, "raised_amount", [0.5], ["year"], names=["median_raised"])
    return q.filter(F.col("n") > min_rounds).select(F.col("year").cast("int"), F.col("n").alias("rounds"), "median_raised")


def acquisitions_dedup(acquisitions: DataFrame) -> DataFrame:
    """One deal per (buyer, target): the latest acquired_at (null last), then the smallest id."""
    a = acquisitions.select("id", "acquiring_company_id", "acquired_company_id", "price_amount",
                            F.col("acquired_at").try_cast("date").alias("acquired_at"))
    order = [*sort_key(a, "acquired_at", "desc", "last"), F.col("id")]
    return keep_first(a, ["acquiring_company_id", "acquired_company_id"], order)


def deal_prices(acquisitions: DataFrame) -> DataFrame:
    """The price of each deal kept, staged for reports that read it several times."""
    return stage_table(acquisitions_dedup(acquisitions).select("price_amount"), "deal-prices")


def acquisition_price_bands(acquisitions: DataFrame) -> DataFrame:
    deals = acquisitions_dedup(acquisitions).withColumn("band_no", cut_ordinal(F.col("price_amount"), PRICE_EDGES))
    counts = deals.filter(F.col("band_no").isNotNull()).groupBy("band_no").agg(F.count(F.lit(1)).alias("deals"))
    levels = acquisitions.sparkSession.createDataFrame(list(enumerate(PRICE_BANDS, start=1)), "band_no int, band string")
    return levels.join(F.broadcast(counts), "band_no", "left").select(
        F.col("band_no").cast("int"), "band", F.coalesce("deals", F.lit(0)).cast("long").alias("deals"))


def education_presence_flags(people: DataFrame, education: DataFrame) -> DataFrame:
    per = education.groupBy("person_id").agg(
        F.max(F.col("instituition").isNotNull().cast("int")).alias("__i"),
        F.max(F.col("graduated_at").isNotNull().cast("int")).alias("__g"))
    out = people.select("id").join(per, people["id"] == per["person_id"], "left")
    i, g = F.coalesce("__i", F.lit(0)), F.coalesce("__g", F.lit(0))
    return out.select("id", i.cast("int").alias("has_institution"), g.cast("int").alias("has_graduation"),
                      (i + g).cast("int").alias("flags"))


def education_coverage(people: DataFrame, education: DataFrame) -> DataFrame:
    """Mean share of staff with and without an education record, per company size band."""
    staff = people.filter(F.col("company_id").isNotNull()).select("id", "company_id")
    educated = education.select(F.col("person_id").alias("id")).distinct().withColumn("__edu", F.lit(1))
    per_company = staff.join(educated, "id", "left").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("staff"), F.count("__edu").alias("with_edu"))
    per_company = (per_company.withColumn("share_with", F.col("with_edu") / F.col("staff"))
                              .withColumn("band_no", cut_ordinal(F.col("staff"), STAFF_EDGES)))
    bands = per_company.filter(F.col("band_no").isNotNull()).groupBy("band_no").agg(
        F.count(F.lit(1)).alias("companies"), F.avg("share_with").alias("mean_share_with"),
        F.avg(F.lit(1.0) - F.col("share_with")).alias("mean_share_without"))
    levels = people.sparkSession.createDataFrame(list(enumerate(STAFF_BANDS, start=1)), "band_no int, band string")
    return levels.join(F.broadcast(bands), "band_no", "left").select(
        F.col("band_no").cast("int"), "band", F.coalesce("companies", F.lit(0)).cast("long").alias("companies"),
        "mean_share_with", "mean_share_without")


def company_max_price(companies: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Companies with the highest price of the deals that acquired them (no fan-out)."""
    return join_aggregated(companies, acquisitions, "company_id", "acquired_company_id",
                           [F.max("price_amount").alias("max_price")])


def free_acquisitions(companies: DataFrame, acquisitions: DataFrame) -> DataFrame:
    funded = companies.filter((F.col("funding_total") > 0) & (F.col("funding_rounds") > 0)
                              & F.col("status").isin("acquired", "closed"))
    priced = company_max_price(funded, acquisitions)
    return priced.filter(F.col("max_price").isNotNull() & (F.col("max_price") < 2)).select(
        "company_id", "name", "status", "funding_total", "funding_rounds", "max_price")


def free_acquisitions_funding(companies: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Funding of the companies sold for 0 or 1: well-funded ones make such prices doubtful."""
    return describe(free_acquisitions(companies, acquisitions), "funding_total")


def rounds_by_status(companies: DataFrame) -> DataFrame:
    """Distribution of funding-round counts per status, with whole-table p90 and p99 beside it."""
    c = companies.filter(F.col("funding_rounds").isNotNull())
    per = c.filter(F.col("status").isNotNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("companies"), F.min("funding_rounds").alias("min"),
        F.avg("funding_rounds").alias("mean"), F.max("funding_rounds").alias("max"))
    q = exact_quantiles(c.filter(F.col("status").isNotNull()), "funding_rounds", [0.5, 0.9, 0.99], ["status"],
                        names=["median", "status_p90", "status_p99"]).drop("n")
    g = exact_quantiles(c, "funding_rounds", [0.9, 0.99], names=["global_p90", "global_p99"]).drop("n")
    out = attach_global(per.join(q, "status"), g)
    return out.select("status", "companies", F.col("min").cast("int"), "median", "mean", F.col("max").cast("int"),
                      "status_p90", "status_p99", "global_p90", "global_p99")


def category_price_quartiles(companies: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Per company category: acquired companies priced at 2 or more, price quartiles and spread.

    A company's price is the highest price of its acquisitions; the lower prices (0 and 1)
    mark symbolic deals and are left out.
    """
    priced = company_max_price(companies.select("company_id", "category_code"), acquisitions)
    priced = priced.filter(F.col("max_price").isNotNull() & (F.col("max_price") >= 2) & F.col("category_code").isNotNull())
    q = exact_quantiles(priced, "max_price", [0.25, 0.5, 0.75], ["category_code"], names=["p25", "median_price", "p75"])
    return q.withColumn("spread", F.col("p75") - F.col("p25")).withColumnRenamed("n", "companies").select(
        "category_code", "companies", "p25", "median_price", "p75", "spread")


def category_price_spread(companies: DataFrame, acquisitions: DataFrame, k: int = 10) -> DataFrame:
    """Categories with the highest median acquisition price, and the interquartile spread."""
    q = category_price_quartiles(companies, acquisitions)
    top = top_k(q, [F.col("median_price").desc(), F.col("spread").desc(), F.col("category_code").asc()], k)
    return top.select(F.col("position").cast("int"), "category_code", "companies", "median_price", "spread")


def funding_outlier_fences(companies: DataFrame) -> DataFrame:
    return outlier_fences(companies, "funding_total")


def funding_box_stats(companies: DataFrame) -> DataFrame:
    """Box-plot numbers of company funding totals per status (null status dropped)."""
    return box_stats(companies.filter(F.col("status").isNotNull()), "funding_total", ["status"]).drop("iqr")


def acquisition_price_box_stats(acquisitions: DataFrame) -> DataFrame:
    """Box-plot numbers of deal prices after keeping one deal per buyer and target."""
    return box_stats(deal_prices(acquisitions), "price_amount").drop("iqr")


def acquisition_price_histogram(acquisitions: DataFrame, bins: int = 25) -> DataFrame:
    """Deal counts in equal-width price bins after keeping one deal per buyer and target."""
    return histogram(deal_prices(acquisitions), "price_amount", bins)


def company_dataset(raw: DataFrame, acquisitions: DataFrame, people: DataFrame, education: DataFrame) -> DataFrame:
    """Funded or sold companies with their rounds, purchases and staff, one row per company.

    Every other table is reduced to one row per company before it is joined, so no join repeats
    a company or inflates a sum. Where rows of a company disagree, each column takes its
    smallest value. Companies without rounds, buyers or staff have zeros there.
    """
    facts = ["name", "category_code", "country_code", "status", "investment_rounds", "funding_rounds", "funding_total"]
    companies = raw.filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(*[F.min(c).alias(c) for c in facts])
    companies = companies.filter((F.col("investment_rounds") > 0) | (F.col("funding_rounds") > 0) | (F.col("status") == "acquired"))
    educated = education.select(F.col("person_id").alias("id")).distinct().withColumn("educated", F.lit(1))
    staff = people.filter(F.col("company_id").isNotNull()).select("id", F.col("company_id").alias("employer")).join(educated, "id", "left")
    out = join_aggregated(companies, split_rounds(raw), "company_id", "company_id_2", [
        F.count(F.lit(1)).alias("rounds"), F.sum("raised_amount").alias("raised_total"),
        F.min("funded_at").alias("first_funded_at"), F.max("funded_at").alias("last_funded_at")])
    out = join_aggregated(out, acquisitions, "company_id", "acquired_company_id", [
        F.count_distinct("acquiring_company_id").alias("buyers"), F.max("price_amount").alias("max_price")])
    out = join_aggregated(out, staff, "company_id", "employer", [
        F.count(F.lit(1)).alias("staff"), F.count("educated").alias("educated_staff")])
    out = out.fillna(0, ["rounds", "raised_total", "buyers", "staff", "educated_staff"])
    return out.select("company_id", "name", "category_code", "country_code", "status", "funding_rounds", "funding_total",
                      "rounds", "raised_total", "first_funded_at", "last_funded_at", "buyers", "max_price", "staff", "educated_staff")


def price_by_rounds_before_sale(acquisitions: DataFrame, rounds: DataFrame) -> DataFrame:
    """Deals and their median price by the number of funding rounds before the sale.

    Rounds and sales are first counted per company and day, so the running count sees one row
    per day of a company, however many rounds or sales it has.
    """
    company, day = F.col("acquired_company_id"), F.col("acquired_at")
    deals = stage_table(acquisitions_dedup(acquisitions).filter(day.isNotNull()).select(company, day, "price_amount"), "dated-deals")
    opened = rounds.filter(F.col("funded_at").isNotNull()).select(F.col("company_id_2").alias("company"), F.col("funded_at").alias("day"), F.lit(1).alias("opened"))
    days = opened.unionByName(deals.select(company.alias("company"), day.alias("day"), F.lit(0).alias("opened")))
    earlier = Window.partitionBy("company").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (days.groupBy("company", "day").agg(F.sum("opened").alias("opened"))
              .select("company", "day", F.coalesce(F.sum("opened").over(earlier), F.lit(0)).alias("rounds_before")))
    sold = deals.join(before, (company == F.col("company")) & (day == F.col("day")), "left").select(
        F.coalesce("rounds_before", F.lit(0)).cast("long").alias("rounds_before"), "price_amount")
    sold = stage_table(sold, "sales-after-rounds")
    # 0 and 1 stand for an unknown price.
    real = F.col("price_amount") >= 2
    counts = sold.groupBy("rounds_before").agg(F.count(F.lit(1)).alias("deals"), F.count_if(real).alias("priced_deals"))
    median = exact_quantiles(sold.filter(real), "price_amount", [0.5], ["rounds_before"], names=["median_price"]).drop("n")
    return counts.join(median, "rounds_before", "left").select("rounds_before", "deals", "priced_deals", "median_price")


def ownership_chains(acquisitions: DataFrame) -> DataFrame:
    """The direct and the last owner of every sold company, and how many owners lie between.

    Each pass lets every company look as far ahead as its current owner already does, so the
    passes grow with the logarithm of the longest chain. When a pass ends no further chain, the
    companies left lead into a ring of owners, which has no last one (nulls).
    """
    deals = acquisitions.select("id", "acquiring_company_id", "acquired_company_id", F.col("acquired_at").try_cast("date").alias("acquired_at"))
    latest = keep_first(deals, ["acquired_company_id"], [*sort_key(deals, "acquired_at", "desc", "last"), F.col("id")])
    owners = stage_table(latest.select(F.col("acquired_company_id").alias("company"), F.col("acquiring_company_id").alias("owner")), "owners")
    sold = owners.select(F.col("company").alias("sold"))
    chains = owners.join(sold, F.col("owner") == F.col("sold"), "left").select(
        "company", "owner", F.col("owner").alias("last"), F.lit(1).cast("long").alias("steps"), F.col("sold").isNull().alias("ended"))
    chains, before = stage_table(chains, "ownership"), None
    going = chains.filter(~F.col("ended")).count()
    while going and going != before:
        ahead = chains.select(F.col("company").alias("at"), F.col("last").alias("next"), F.col("steps").alias("more"), F.col("ended").alias("done"))
        moved = chains.filter(~F.col("ended")).join(ahead, F.col("last") == F.col("at")).select(
            "company", "owner", F.col("next").alias("last"), (F.col("steps") + F.col("more")).alias("steps"), F.col("done").alias("ended"))
        chains = stage_table(chains.filter("ended").unionByName(moved), "ownership")
        before, going = going, chains.filter(~F.col("ended")).count()
    return chains.select(F.col("company").alias("acquired_company_id"), F.col("owner").alias("owner_id"),
                         F.when(F.col("ended"), F.col("last")).alias("ultimate_owner_id"), F.when(F.col("ended"), F.col("steps")).cast("int").alias("steps"))


def company_values(raw: DataFrame) -> DataFrame:
    """One row per company; where its rows disagree, each column has its smallest value. Dates are parsed."""
    part = _part(raw, COMPANY_FIRST, COMPANY_LAST).where("company_id IS NOT NULL")
    parsed = part.withColumns({c: F.col(c).try_cast("date") for c in ("founded_at", "closed_at")})
    return parsed.groupBy("company_id").agg(*[F.min(c).alias(c) for c in parsed.columns if c != "company_id"])


def startup_rules(raw: DataFrame, acquisitions: DataFrame) -> list[DataFrame]:
    """Companies, rounds and deals, each with a column per rule: true if broken, null if it can't be checked.

    Columns other than the rules are ``company_id`` and ``item_id``, the round's or deal's id.
    """
    companies = company_values(raw)
    rounds = split_rounds(raw)
    deals = acquisitions.select("id", "acquiring_company_id", "acquired_company_id", F.col("acquired_at").try_cast("date").alias("acquired_at"))
    per_company = rounds.groupBy(F.col("company_id_2").alias("company_id")).agg(F.count("*").alias("rounds"), F.sum("raised_amount").alias("raised"))
    sold = deals.groupBy(F.col("acquired_company_id").alias("company_id")).agg(F.lit(True).alias("sold"))
    whole = companies.join(per_company, "company_id", "left").join(sold, "company_id", "left")
    status, has_deal = F.col("status"), F.coalesce("sold", F.lit(False))
    company_rules = whole.select(
        "company_id", F.lit(None).cast("long").alias("item_id"),
        (F.col("closed_at") < F.col("founded_at")).alias("closed_before_founded"),
        F.when(F.col("closed_at").isNotNull(), status != "closed").alias("closed_but_active"),
        F.when(status == "acquired", ~has_deal).alias("acquired_without_deal"),
        F.when(has_deal, status == "operating").alias("sold_but_operating"),
        (F.col("funding_rounds") != F.coalesce("rounds", F.lit(0))).alias("round_count_differs"),
        (F.abs(F.col("funding_total") - F.coalesce("raised", F.lit(0.0))) > 1).alias("funding_total_differs"))
    lives = companies.select("company_id", "founded_at", "closed_at")
    round_rules = rounds.withColumnRenamed("company_id_2", "company_id").join(lives, "company_id", "left").select(
        "company_id", F.col("funding_round_id").alias("item_id"), (F.col("funded_at") < F.col("founded_at")).alias("round_before_founding"),
        (F.col("funded_at") > F.col("closed_at")).alias("round_after_closing"))
    deal_rules = deals.withColumnRenamed("acquired_company_id", "company_id").join(lives, "company_id", "left").select(
        "company_id", F.col("id").alias("item_id"), (F.col("acquired_at") < F.col("founded_at")).alias("deal_before_founding"),
        (F.col("acquiring_company_id") == F.col("company_id")).alias("self_purchase"))
    return [company_rules, round_rules, deal_rules]


def _rules(items: DataFrame) -> list[str]:
    return [c for c in items.columns if c not in ("company_id", "item_id")]


def startup_sanity_report(items: list[DataFrame]) -> DataFrame:
    """Per rule of ``startup_rules``, how many items could be checked and how many break it."""
    parts = []
    for rows in items:
        counts = rows.agg(*[F.struct(F.lit(r).alias("rule"), F.count(r).alias("checked"), F.count_if(r).alias("violations")).alias(r) for r in _rules(rows)])
        parts.append(counts.select(F.explode(F.array(*_rules(rows))).alias("x")).select("x.*"))
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).withColumn("share", ratio(F.col("violations"), F.col("checked")))


def startup_violations(items: list[DataFrame]) -> DataFrame:
    """``rule``, ``company_id`` and ``item_id`` of every company, round and deal that breaks a rule."""
    parts = [rows.select("company_id", "item_id", F.explode(F.array(*[F.when(F.col(r), F.lit(r)) for r in _rules(rows)])).alias("rule")).where("rule IS NOT NULL")
             for rows in items]
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).select("rule", "company_id", "item_id")


def people_company_join_audit(people: DataFrame, companies: DataFrame) -> DataFrame:
    return join_key_audit(people, companies, "company_id", "company_id")


def downcast_numeric(companies: DataFrame) -> DataFrame:
    return downcast_plan(companies)


def institution_name_variants(education: DataFrame) -> DataFrame:
    e = education.filter(F.col("instituition").isNotNull()).withColumn("key", fold_key(F.col("instituition")))
    out = e.groupBy("key").agg(F.count_distinct("instituition").alias("spellings"), F.count(F.lit(1)).alias("rows"),
                               F.count_distinct("person_id").alias("people"))
    return out.filter(F.col("spellings") > 1)


# Jobs over a data folder -----------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_rounds")


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company table, staged once in the shared folder for the reports that read it."""
    return stage_table(split_companies(_raw(spark, data_dir)), "companies")


def run_split_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut out the companies, publish the table, log rows dropped as all-null or repeated."""
    raw = _raw(spark, data_dir)
    companies = publish_table(split_companies(raw), "companies", data_dir)
    log_rows("export split", row_loss_audit([("raw", raw), ("company_part_not_null", _part(raw, COMPANY_FIRST, COMPANY_LAST)),
                                             ("one_row_per_company", companies)]))
    return companies


def run_split_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut out the funding rounds and publish the table."""
    return publish_table(split_rounds(_raw(spark, data_dir)), "funding_rounds", data_dir)


def run_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_audit(_raw(spark, data_dir))


def run_funding_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_by_year(_raw(spark, data_dir))


def run_acquisitions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisitions_dedup(read_table(spark, data_dir, "acquisitions"))


def run_acquisition_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition_price_bands(read_table(spark, data_dir, "acquisitions"))


def run_education_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return education_presence_flags(read_table(spark, data_dir, "people"), read_table(spark, data_dir, "education"))


def run_education_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return education_coverage(read_table(spark, data_dir, "people"), read_table(spark, data_dir, "education"))


def run_free_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return free_acquisitions(split_companies(_raw(spark, data_dir)), read_table(spark, data_dir, "acquisitions"))


def run_free_acquisitions_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return free_acquisitions_funding(_companies(spark, data_dir), read_table(spark, data_dir, "acquisitions"))


def run_rounds_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounds_by_status(_companies(spark, data_dir))


def run_category_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_spread(_companies(spark, data_dir), read_table(spark, data_dir, "acquisitions"))


def run_category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_quartiles(_companies(spark, data_dir), read_table(spark, data_dir, "acquisitions"))


def run_funding_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_outlier_fences(_companies(spark, data_dir))


def run_funding_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_box_stats(_companies(spark, data_dir))


def run_acquisition_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition_price_box_stats(read_table(spark, data_dir, "acquisitions"))


def run_acquisition_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition_price_histogram(read_table(spark, data_dir, "acquisitions"))


def run_company_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the company table and publish it."""
    tables = (read_table(spark, data_dir, t) for t in ("acquisitions", "people", "education"))
    return publish_table(company_dataset(_raw(spark, data_dir), *tables), "company_dataset", data_dir)


def run_price_by_rounds_before_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_by_rounds_before_sale(read_table(spark, data_dir, "acquisitions"), split_rounds(_raw(spark, data_dir)))


def run_ownership_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership_chains(read_table(spark, data_dir, "acquisitions"))


def run_people_company_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_company_join_audit(read_table(spark, data_dir, "people"), split_companies(_raw(spark, data_dir)))


def run_downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return downcast_numeric(split_companies(_raw(spark, data_dir)))


def run_institution_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return institution_name_variants(read_table(spark, data_dir, "education"))


def run_startup_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all rules, and publish the items that break one."""
    items = [stage_table(rows, "startup-rules") for rows in startup_rules(_raw(spark, data_dir), read_table(spark, data_dir, "acquisitions"))]
    publish_table(startup_violations(items), "startup_violations", data_dir)
    return startup_sanity_report(items)
