WITH f AS (SELECT * FROM ticket_orders WHERE isfinite(revenue)),
q AS (SELECT currency_code, quantile_cont(revenue, 0.99) AS p99 FROM f GROUP BY currency_code)
SELECT f.order_id, f.currency_code, f.revenue, q.p99
FROM f JOIN q ON f.currency_code = q.currency_code
WHERE f.revenue <= q.p99
