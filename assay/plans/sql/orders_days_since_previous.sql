SELECT order_id, user_id, created_ts_msk,
       CAST(created_dt_msk - lag(created_dt_msk) OVER (PARTITION BY user_id ORDER BY created_ts_msk, order_id) AS INTEGER)
           AS days_since_prev
FROM ticket_orders
