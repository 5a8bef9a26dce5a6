"""Exit chances: how likely a startup is to be sold or to go public, learned from those decided.

A logistic regression reads what is known of a company: category, country, founding date, money
and counts. Decided companies are cut into parts; each part is scored by a model that learned
from the others, so the chances also show how well such a model does on unseen companies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.numeric import is_finite, ratio
from assay.operators.common import attach_global
from assay.operators.experiments import mann_whitney_u
from assay.plans.startups import company_values
from assay.session import log_rows, publish_table, stage_table
from assay.sources import read_table

EXITS = ("acquired", "ipo")
FAILURES = ("closed",)
AMOUNTS = ("investment_rounds", "funding_rounds", "funding_total", "milestones")
PARTS = 5
# Feature values are hashed into this many places, however many categories and countries there are.
PLACES = 4_096
PENALTY = 0.01


def outcome(status: Column) -> Column:
    """``exit``, ``failure``, or null while undecided."""
    return F.when(status.isin(*EXITS), "exit").when(status.isin(*FAILURES), "failure")


def company_features(companies: DataFrame) -> DataFrame:
    """``company_id``, ``outcome``, ``part`` and the features of each company.

    Every amount occurs as its logarithm and as its order of magnitude, so a chance may rise and
    fall with it. An unknown value is a category of its own. Nothing is learned from the table here.
    """
    unknown = lambda c: F.coalesce(c.cast("string"), F.lit("unknown"))
    features = [unknown(F.col("category_code")).alias("category"), unknown(F.col("country_code")).alias("country"),
                unknown(F.year("founded_at")).alias("founded_year"),
                F.coalesce(F.datediff("founded_at", F.lit("2000-01-01").cast("date")) / 3652.5, F.lit(0.0)).alias("founded")]
    for name in AMOUNTS:
        value = F.col(name).cast("double")
        size = F.when(is_finite(value), F.signum(value) * F.log1p(F.abs(value)))
        features += [F.coalesce(size, F.lit(0.0)).alias(name), unknown(F.floor(size)).alias(f"{name}_size")]
    part = F.pmod(F.xxhash64("company_id"), F.lit(PARTS)).cast("int")
    return companies.select("company_id", outcome(F.col("status")).alias("outcome"), part.alias("part"), *features)


def exit_chances(companies: DataFrame) -> DataFrame:
    """``company_id``, ``outcome`` and ``exit_chance`` of each company; ``companies`` has one row for each.

    A decided company is scored by the model that did not learn from its part, an undecided one by
    the mean of all models. Where the other parts hold one outcome only, or nothing, the chance is
    their share of exits, drawn towards one half. Without companies of both outcomes it is null.
    """
    rows = company_features(companies)
    names = [c for c in rows.columns if c not in ("company_id", "outcome", "part")]
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=PLACES)
    rows = stage_table(hasher.transform(rows).select("company_id", "outcome", "part", "features"), "company-features")
    known = rows.where("outcome IS NOT NULL").withColumn("label", (F.col("outcome") == "exit").cast("double"))
    counts = {r["part"]: (r["exits"], r["n"]) for r in known.groupBy("part").agg(F.sum("label").alias("exits"), F.count("*").alias("n")).collect()}
    exits, decided = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not 0 < exits < decided:
        return rows.select("company_id", "outcome", F.lit(None).cast("double").alias("exit_chance"))
    scored, chances = rows, []
    for part in range(PARTS):
        own_exits, own = counts.get(part, (0, 0))
        seen_exits, seen = exits - own_exits, decided - own
        if 0 < seen_exits < seen:
            model = LogisticRegression(regParam=PENALTY, probabilityCol=f"chance_{part}", rawPredictionCol="", predictionCol="").fit(known.where(F.col("part") != part))
            scored = model.transform(scored)
            chances.append(vector_to_array(f"chance_{part}")[1])
        else:
            chances.append(F.lit((seen_exits + 1) / (seen + 2)))
    unseen = F.element_at(F.array(*chances), F.col("part") + 1)
    chance = F.when(F.col("outcome").isNotNull(), unseen).otherwise(reduce(lambda a, b: a + b, chances) / PARTS)
    return scored.select("company_id", "outcome", chance.alias("exit_chance"))


def chance_quality(scored: DataFrame) -> DataFrame:
    """One row on how well the chances tell exits from failures.

    ``separation`` is the share of pairs of an exit and a failure in which the exit has the higher
    chance, equal chances counting half: 0.5 is guessing, 1 is perfect. Null without both outcomes.
    """
    decided = scored.where("outcome IS NOT NULL AND exit_chance IS NOT NULL")
    is_exit = F.col("outcome") == "exit"
    shares = decided.agg(F.count("*").alias("decided"), F.avg(is_exit.cast("double")).alias("exit_share"), F.avg("exit_chance").alias("mean_chance"))
    ranks = mann_whitney_u(decided, "exit_chance", "outcome", "exit", "failure")
    separation = ranks.select(ratio(F.col("statistic"), F.col("n_a").cast("double") * F.col("n_b")).alias("separation"))
    return attach_global(shares, separation)


def run_exit_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every company, publish the scores and log how well they separate the outcomes."""
    scored = publish_table(exit_chances(company_values(read_table(spark, data_dir, "company_rounds"))), "exit_chances", data_dir)
    log_rows("exit chances", chance_quality(scored))
    return scored
