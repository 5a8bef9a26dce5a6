"""Reports on users and companies, held against results worked out by hand from made-up rows."""

from __future__ import annotations

from datetime import date

from assay.plans import experiment, startups, tickets


def test_retention_of_install_days(spark):
    day = lambda n: date(2025, 10, n)
    rows = [("a", day(1), day(1)), ("a", day(1), day(3)), ("b", day(1), day(2)), ("c", day(2), day(2)), ("c", day(2), day(2)), ("c", day(2), day(3)),
            # Installed before the first day seen.
            ("d", date(2025, 9, 30), day(1))]
    found = experiment.install_cohort_retention(spark.createDataFrame(rows, "user_id string, install_date date, session_date date"))
    assert sorted(map(tuple, found.collect())) == [
        (day(1), 0, 2, 1, 0.5), (day(1), 1, 2, 1, 0.5), (day(1), 2, 2, 1, 0.5), (day(2), 0, 1, 1, 1.0), (day(2), 1, 1, 1, 1.0)]


def test_favourites_change_between_seasons(spark):
    rows = [("a", "concerts", "summer"), ("a", "concerts", "summer"), ("a", "sport", "summer"), ("a", "sport", "autumn"),
            # A tie goes to the first name; nothing ordered in autumn.
            ("b", "sport", "summer"), ("b", "concerts", "summer"), ("c", "theatre", "autumn"), ("c", None, "autumn"), ("d", "sport", "winter")]
    found = tickets.preference_transitions(spark.createDataFrame(rows, "user_id string, event_type_main string, season string"))
    assert {(r.summer_type, r.autumn_type): (r.users, r.share) for r in found.collect()} == {
        ("concerts", "sport"): (1, 0.5), ("concerts", None): (1, 0.5), (None, "theatre"): (1, 1.0)}


def test_profile_of_buyers(spark):
    day = lambda n: date(2024, 9, n)
    rows = [("a", day(1), 2, 10.0, "sport", "mobile", "x"), ("a", day(4), None, None, "concerts", "desktop", "x"),
            ("a", day(7), 1, 5.0, "concerts", "mobile", "y"), ("b", day(2), 1, None, None, "desktop", None)]
    orders = spark.createDataFrame(rows, "user_id string, created_dt_msk date, tickets_count int, revenue_rub double, event_type_main string, "
                                         "device_type_canonical string, region_name string")
    assert sorted(map(tuple, tickets.user_ticket_profile(orders).collect())) == [
        ("a", 3, 3, 15.0, day(1), day(7), 3.0, "concerts", "mobile", 2), ("b", 1, 1, 0.0, day(2), day(2), None, None, "desktop", 0)]


def test_companies_with_rounds_buyers_and_staff(spark):
    schema = ("company_id long, name string, category_code string, status string, founded_at string, closed_at string, network_username string, "
              "country_code string, investment_rounds int, funding_rounds int, funding_total double, milestones int, funding_round_id long, "
              "company_id_2 long, funded_at string, funding_round_type string, raised_amount double, participants int, is_first_round int, is_last_round int")
    one = (1, "One", "web", "operating", None, None, None, "USA", 0, 2, 150.0, 1)
    first, second = (10, 1, "2010-01-01", "angel", 100.0, 1, 0, 1), (11, 1, "2011-01-01", "series-a", 50.0, 2, 1, 0)
    none = (None,) * 8
    raw = spark.createDataFrame([one + first, one + first, one + second, (2, "Two", None, "acquired", None, None, None, None, 0, 0, 0.0, 0) + none,
                                 (3, "Three", None, "operating", None, None, None, None, 0, 0, 0.0, 0) + none, (None,) * 20], schema)
    deals = spark.createDataFrame([(1, 9, 1, 5), (2, 8, 1, 7), (3, 9, 1, 1)], "id long, acquiring_company_id long, acquired_company_id long, price_amount long")
    people = spark.createDataFrame([(1, 1), (2, 1), (3, None), (4, 77)], "id long, company_id long")
    education = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "id long, person_id long")
    found = startups.company_dataset(raw, deals, people, education).collect()
    assert sorted(map(tuple, found)) == [
        (1, "One", "web", "USA", "operating", 2, 150.0, 2, 150.0, date(2010, 1, 1), date(2011, 1, 1), 2, 7, 2, 1),
        (2, "Two", None, None, "acquired", 0, 0.0, 0, 0.0, None, None, 0, None, 0, 0)]
