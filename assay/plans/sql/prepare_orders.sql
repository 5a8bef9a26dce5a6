WITH f AS (SELECT * FROM ticket_orders WHERE isfinite(revenue)),
q AS (SELECT currency_code, quantile_cont(revenue, 0.99) AS p99 FROM f GROUP BY currency_code),
t AS (SELECT f.* FROM f JOIN q ON q.currency_code = f.currency_code WHERE f.revenue <= q.p99),
d AS (
    SELECT min(order_id) AS order_id, user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit,
           currency_code, device_type_canonical, revenue, service_name, tickets_count, total
    FROM t
    GROUP BY user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit, currency_code,
             device_type_canonical, revenue, service_name, tickets_count, total
),
j AS (
    SELECT d.*,
           CASE e.event_type_main WHEN 'theater' THEN 'theatre' WHEN 'standup' THEN 'stand-up'
                ELSE e.event_type_main END AS event_type_main,
           e.region_name,
           CASE WHEN d.currency_code = 'rub' THEN d.revenue
                WHEN d.currency_code = 'kzt' AND r.curs IS NOT NULL THEN d.revenue / r.nominal * r.curs END AS revenue_rub
    FROM d
    LEFT JOIN ticket_events e ON e.event_id = d.event_id
    LEFT JOIN currency_rates r ON r.data = d.created_dt_msk AND r.cdx = d.currency_code
)
SELECT order_id, user_id, created_dt_msk, created_ts_msk, event_id, event_type_main, region_name, service_name,
       device_type_canonical, age_limit, currency_code, revenue, tickets_count, revenue_rub,
       CASE WHEN tickets_count = 0 THEN NULL ELSE revenue_rub / tickets_count END AS one_ticket_revenue_rub,
       month(created_dt_msk)::INTEGER AS month,
       CASE WHEN month(created_dt_msk) IN (12, 1, 2) THEN 'winter'
            WHEN month(created_dt_msk) IN (3, 4, 5) THEN 'spring'
            WHEN month(created_dt_msk) IN (6, 7, 8) THEN 'summer'
            WHEN month(created_dt_msk) IN (9, 10, 11) THEN 'autumn' END AS season
FROM j
