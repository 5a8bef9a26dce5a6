"""Exit chances on made-up companies whose outcome follows a known rule."""

from __future__ import annotations

import random

import pytest

from assay.plans import exits

SCHEMA = ("company_id long, category_code string, status string, founded_at date, closed_at date, country_code string, "
          "investment_rounds int, funding_rounds int, funding_total double, milestones int")


def companies(spark, count, status, funding=lambda rng: rng.choice([0.0, rng.lognormvariate(13, 2)])):
    rng, rows = random.Random(5), []
    for i in range(count):
        total = funding(rng)
        rows.append((i, rng.choice(["web", "games", None]), status(i, total), None, None, rng.choice(["USA", "DEU", None]),
                     rng.randrange(3), rng.choice([None, 1, 2]), total, rng.randrange(4)))
    return spark.createDataFrame(rows, SCHEMA)


def test_funding_that_decides_the_outcome_is_found(spark):
    rule = lambda i, total: None if i % 7 == 0 else "operating" if i % 7 == 1 else ("acquired", "ipo")[i % 2] if total > 2e6 else "closed"
    scored = exits.exit_chances(companies(spark, 1_800, rule)).collect()
    assert len(scored) == 1_800 and all(0 <= r.exit_chance <= 1 for r in scored)
    good, bad = ([r.exit_chance for r in scored if r.outcome == o] for o in ("exit", "failure"))
    assert len(good) + len(bad) + sum(r.outcome is None for r in scored) == 1_800
    assert sum(g > b for g in good for b in bad) >= 0.95 * len(good) * len(bad)
    assert abs(sum(good + bad) / len(good + bad) - len(good) / len(good + bad)) < 0.03
    quality = exits.chance_quality(spark.createDataFrame(scored)).first()
    pairs = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert quality.decided == len(good + bad) and quality.separation == pytest.approx(pairs)


def test_chances_don_t_come_from_the_company_itself(spark):
    # Outcomes are drawn by lot, so a model can only separate them if it has seen them.
    lot = random.Random(8)
    scored = exits.exit_chances(companies(spark, 1_000, lambda i, total: lot.choice(["acquired", "closed"])))
    assert abs(exits.chance_quality(scored).first().separation - 0.5) < 0.08


def test_few_companies_and_odd_values(spark):
    nothing = exits.exit_chances(companies(spark, 0, lambda i, total: None))
    assert nothing.count() == 0 and exits.chance_quality(nothing).first().separation is None
    one_sided = exits.exit_chances(companies(spark, 20, lambda i, total: "closed" if i else "operating")).collect()
    assert {r.exit_chance for r in one_sided} == {None} and len(one_sided) == 20
    for odd in (float("nan"), float("inf"), -5.0, None):
        two = exits.exit_chances(companies(spark, 2, lambda i, total: ("closed", "ipo")[i], lambda rng: odd)).collect()
        assert all(0 < r.exit_chance < 1 for r in two)
