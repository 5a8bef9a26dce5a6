-- uses: prepare_orders
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END,
           CASE WHEN grouping(event_type_main) = 0 THEN 'event_type_main' END,
           CASE WHEN grouping(region_name) = 0 THEN 'region_name' END,
           CASE WHEN grouping(device_type_canonical) = 0 THEN 'device_type_canonical' END), ''), 'all') AS dims,
       month::INTEGER AS month, event_type_main, region_name, device_type_canonical,
       count(*) AS orders, count(DISTINCT user_id) AS users, count(DISTINCT event_id) AS events,
       coalesce(sum(tickets_count), 0)::BIGINT AS tickets, coalesce(sum(revenue_rub), 0) AS revenue_rub,
       CASE WHEN coalesce(sum(tickets_count), 0) <> 0 THEN coalesce(sum(revenue_rub), 0) / sum(tickets_count) END AS revenue_per_ticket
FROM prepare_orders
GROUP BY CUBE (month, event_type_main, region_name, device_type_canonical)
