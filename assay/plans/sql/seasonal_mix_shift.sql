-- uses: prepare_orders
WITH r AS (SELECT * FROM prepare_orders WHERE season IN ('summer', 'autumn')),
l AS (
    SELECT 'event_type_main' AS dimension, event_type_main AS value, season FROM r
    UNION ALL SELECT 'device_type_canonical', device_type_canonical, season FROM r
    UNION ALL SELECT 'age_limit', CAST(age_limit AS VARCHAR), season FROM r
),
c AS (
    SELECT dimension, value, count(*) FILTER (WHERE season = 'summer') AS summer_orders,
           count(*) FILTER (WHERE season = 'autumn') AS autumn_orders
    FROM l GROUP BY dimension, value
),
s AS (
    SELECT *, CASE WHEN sum(summer_orders) OVER w = 0 THEN NULL ELSE summer_orders::DOUBLE / sum(summer_orders) OVER w END AS summer_share,
              CASE WHEN sum(autumn_orders) OVER w = 0 THEN NULL ELSE autumn_orders::DOUBLE / sum(autumn_orders) OVER w END AS autumn_share
    FROM c WINDOW w AS (PARTITION BY dimension)
)
SELECT dimension, value, summer_orders, autumn_orders, summer_share, autumn_share,
       CASE WHEN summer_share = 0 OR summer_share IS NULL THEN NULL
            ELSE (autumn_share - summer_share) / summer_share * 100 END AS change_pct
FROM s
