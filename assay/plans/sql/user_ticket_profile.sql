-- uses: prepare_orders
WITH types AS (
    SELECT user_id, event_type_main FROM prepare_orders WHERE event_type_main IS NOT NULL
    GROUP BY user_id, event_type_main
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, event_type_main) = 1
),
devices AS (
    SELECT user_id, device_type_canonical FROM prepare_orders WHERE device_type_canonical IS NOT NULL
    GROUP BY user_id, device_type_canonical
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device_type_canonical) = 1
)
SELECT o.user_id, count(*) AS orders, coalesce(sum(o.tickets_count), 0)::BIGINT AS tickets,
       coalesce(sum(o.revenue_rub), 0) AS revenue_rub, min(o.created_dt_msk) AS first_order,
       max(o.created_dt_msk) AS last_order,
       date_diff('day', min(o.created_dt_msk), max(o.created_dt_msk)) / nullif(count(*) - 1, 0) AS mean_gap_days,
       any_value(t.event_type_main) AS main_event_type, any_value(d.device_type_canonical) AS main_device,
       count(DISTINCT o.region_name) AS regions
FROM prepare_orders o
LEFT JOIN types t ON t.user_id = o.user_id
LEFT JOIN devices d ON d.user_id = o.user_id
GROUP BY o.user_id
