-- uses: daily_kpis
SELECT isodow(created_dt_msk)::INTEGER AS weekday_no, dayname(created_dt_msk) AS weekday,
       isodow(created_dt_msk) >= 6 AS is_weekend, count(*) AS days,
       avg(orders) AS mean_orders, avg(users) AS mean_users, avg(orders_per_user) AS mean_orders_per_user,
       avg(revenue_per_ticket) AS mean_revenue_per_ticket
FROM daily_kpis
GROUP BY isodow(created_dt_msk), dayname(created_dt_msk)
