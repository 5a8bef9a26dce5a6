-- uses: prepare_orders
WITH a AS (
    SELECT created_dt_msk, count(*) AS orders, count(DISTINCT user_id) AS users,
           coalesce(sum(revenue_rub), 0) AS revenue_rub, coalesce(sum(tickets_count), 0)::BIGINT AS tickets
    FROM prepare_orders WHERE season = 'autumn' GROUP BY created_dt_msk
)
SELECT created_dt_msk, orders, users, orders::DOUBLE / users AS orders_per_user, revenue_rub, tickets,
       CASE WHEN tickets = 0 THEN NULL ELSE revenue_rub / tickets END AS revenue_per_ticket
FROM a
