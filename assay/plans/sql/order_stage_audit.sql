WITH f AS (SELECT * FROM ticket_orders WHERE isfinite(revenue)),
q AS (SELECT currency_code, quantile_cont(revenue, 0.99) AS p99 FROM f GROUP BY currency_code),
t AS (SELECT f.* FROM f JOIN q ON q.currency_code = f.currency_code WHERE f.revenue <= q.p99),
d AS (
    SELECT min(order_id) AS order_id FROM t
    GROUP BY user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit, currency_code,
             device_type_canonical, revenue, service_name, tickets_count, total
),
c AS (
    SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM ticket_orders) AS rows_after
    UNION ALL SELECT 2, 'finite_revenue', (SELECT count(*) FROM f)
    UNION ALL SELECT 3, 'trim_p99_by_currency', (SELECT count(*) FROM t)
    UNION ALL SELECT 4, 'dedup_business_key', (SELECT count(*) FROM d)
),
w AS (SELECT *, coalesce(lag(rows_after) OVER (ORDER BY stage_no), rows_after) AS rows_before FROM c)
SELECT stage_no::INTEGER AS stage_no, stage, rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CASE WHEN rows_before = 0 THEN NULL ELSE 100.0::DOUBLE * (rows_before - rows_after) / rows_before END AS pct_removed
FROM w
