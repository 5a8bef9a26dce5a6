"""Ownership, sales and the joined company table on small hand-worked deals."""

from __future__ import annotations

from assay.plans import startups

DEALS = "id long, acquiring_company_id long, acquired_company_id long, term_code string, price_amount long, acquired_at string"


def test_owners_of_long_chains_and_rings(spark):
    chain = [(i, i + 1, i, None, 0, "2010-01-01") for i in range(1, 38)]
    ring = [(100 + i, 200 + (i + 1) % 5, 200 + i, None, 0, None) for i in range(5)]
    more = [(300, 200, 300, None, 0, "2011-01-01"), (301, 301, 301, None, 0, "2011-01-01"),
            # Sold twice: the later buyer counts, and of one day the smaller id.
            (400, 1, 400, None, 0, "2012-05-01"), (401, 37, 400, None, 0, "2013-05-01"), (402, 2, 400, None, 0, "2013-05-01"), (399, 3, 400, None, 0, "bad")]
    found = {r[0]: tuple(r)[1:] for r in startups.ownership_chains(spark.createDataFrame(chain + ring + more, DEALS)).collect()}
    assert all(found[i] == (i + 1, 38, 38 - i) for i in range(1, 38))
    assert all(found[200 + i] == (200 + (i + 1) % 5, None, None) for i in range(5))
    assert found[300] == (200, None, None) and found[301] == (301, None, None) and found[400] == (37, 38, 2)
    assert len(found) == 37 + 5 + 3


def test_no_deals_have_no_owners(spark):
    assert startups.ownership_chains(spark.createDataFrame([], DEALS)).count() == 0


def test_only_rounds_before_the_day_of_sale_count(spark):
    deals = [(1, 10, 1, None, 5, "2010-01-02"), (2, 11, 1, None, 1, "2010-01-03"), (3, 12, 2, None, 7, "2010-01-01"), (4, 13, 2, None, 9, None)]
    rounds = [(1, "2010-01-01"), (1, "2010-01-02"), (1, "2010-01-02"), (1, None), (3, "2009-01-01")]
    rounds = spark.createDataFrame(rounds, "company_id_2 long, funded_at string").selectExpr("company_id_2", "date(funded_at) AS funded_at")
    found = startups.price_by_rounds_before_sale(spark.createDataFrame(deals, DEALS), rounds).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 7.0), (1, 1, 1, 5.0), (3, 1, 0, None)]
