-- uses: prepare_orders
WITH favourites AS (
    SELECT user_id, season, event_type_main
    FROM prepare_orders
    WHERE season IN ('summer', 'autumn') AND event_type_main IS NOT NULL
    GROUP BY user_id, season, event_type_main
    QUALIFY row_number() OVER (PARTITION BY user_id, season ORDER BY count(*) DESC, event_type_main) = 1
),
pairs AS (
    SELECT max(event_type_main) FILTER (season = 'summer') AS summer_type,
           max(event_type_main) FILTER (season = 'autumn') AS autumn_type
    FROM favourites GROUP BY user_id
)
SELECT summer_type, autumn_type, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY summer_type) AS share
FROM pairs GROUP BY summer_type, autumn_type
