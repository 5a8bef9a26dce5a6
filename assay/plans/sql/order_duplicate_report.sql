WITH a AS (
    SELECT count(*) AS n FROM ticket_orders
    GROUP BY order_id, user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit, currency_code,
             device_type_canonical, revenue, service_name, tickets_count, total
),
b AS (
    SELECT count(*) AS n FROM ticket_orders
    GROUP BY user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit, currency_code,
             device_type_canonical, revenue, service_name, tickets_count, total
)
SELECT 'all_columns' AS subset, count(*) FILTER (WHERE n > 1) AS groups_repeated,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS surplus_rows,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_repeats
FROM a
UNION ALL
SELECT 'business_key', count(*) FILTER (WHERE n > 1), coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT
FROM b
