"""Declared schemas of the twelve raw analyst tables.

Reading with a declared schema keeps jobs independent of inference and makes a changed
export fail loudly at the scan instead of deep inside a report.
"""

from __future__ import annotations

RAW_SCHEMAS: dict[str, str] = {
    "ticket_orders": (
        "order_id BIGINT, user_id STRING, created_dt_msk DATE, created_ts_msk TIMESTAMP_NTZ, "
        "event_id BIGINT, cinema_circuit STRING, age_limit INT, currency_code STRING, "
        "device_type_canonical STRING, revenue DOUBLE, service_name STRING, tickets_count INT, "
        "total DOUBLE"),
    "ticket_events": (
        "event_id BIGINT, event_name STRING, event_type_description STRING, event_type_main STRING, "
        "organizers STRING, region_name STRING, city_name STRING, city_id BIGINT, venue_id BIGINT, "
        "venue_name STRING, venue_address STRING"),
    "currency_rates": "data DATE, nominal INT, curs DOUBLE, cdx STRING",
    "app_sessions": (
        "session_id STRING, user_id STRING, session_date DATE, session_start_ts TIMESTAMP_NTZ, "
        "install_date DATE, registration_flag INT, page_counter INT, region STRING, device STRING, "
        "test_group STRING"),
    "reading_hours": "row_idx BIGINT, city STRING, puid BIGINT, hours DOUBLE",
    "venues": (
        "id STRING, name STRING, category STRING, address STRING, district STRING, hours STRING, "
        "rating DOUBLE, chain INT, seats DOUBLE"),
    "venue_prices": "id STRING, price STRING, avg_bill STRING",
    "games": (
        "name STRING, platform STRING, year_of_release DOUBLE, genre STRING, na_sales DOUBLE, "
        "eu_sales STRING, jp_sales STRING, other_sales DOUBLE, critic_score DOUBLE, "
        "user_score STRING, rating STRING"),
    "company_rounds": (
        "company_id BIGINT, name STRING, category_code STRING, status STRING, founded_at STRING, "
        "closed_at STRING, network_username STRING, country_code STRING, investment_rounds INT, "
        "funding_rounds INT, funding_total DOUBLE, milestones INT, funding_round_id BIGINT, "
        "company_id_2 BIGINT, funded_at STRING, funding_round_type STRING, raised_amount DOUBLE, "
        "participants INT, is_first_round INT, is_last_round INT"),
    "acquisitions": (
        "id BIGINT, acquiring_company_id BIGINT, acquired_company_id BIGINT, term_code STRING, "
        "price_amount BIGINT, acquired_at STRING"),
    "people": "id BIGINT, first_name STRING, last_name STRING, company_id BIGINT, network_username STRING",
    "education": "id BIGINT, person_id BIGINT, instituition STRING, graduated_at STRING",
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def schema_of(name: str) -> str:
    """The declared schema of raw table ``name`` as a DDL string (accepted by ``spark.read.schema``)."""
    return RAW_SCHEMAS[name]
