-- uses: prepare_orders
WITH a AS (
    SELECT service_name, count(DISTINCT event_id) AS events, count(*) AS orders,
           coalesce(sum(revenue_rub), 0) AS revenue_rub
    FROM prepare_orders WHERE season = 'autumn' AND service_name IS NOT NULL GROUP BY service_name
)
SELECT service_name, events, orders, revenue_rub,
       events::DOUBLE / sum(events) OVER () AS event_share,
       orders::DOUBLE / sum(orders) OVER () AS order_share,
       revenue_rub / sum(revenue_rub) OVER () AS revenue_share,
       row_number() OVER (ORDER BY revenue_rub DESC, service_name ASC)::INTEGER AS position
FROM a
