-- uses: prepare_orders
WITH a AS (
    SELECT event_type_main,
           avg(one_ticket_revenue_rub) FILTER (WHERE season = 'summer') AS summer_mean,
           avg(one_ticket_revenue_rub) FILTER (WHERE season = 'autumn') AS autumn_mean
    FROM prepare_orders WHERE season IN ('summer', 'autumn') GROUP BY event_type_main
)
SELECT event_type_main, summer_mean, autumn_mean,
       CASE WHEN summer_mean IS NULL OR summer_mean = 0 THEN NULL
            ELSE (autumn_mean - summer_mean) / summer_mean * 100 END AS change_pct
FROM a
