-- uses: prepare_orders
WITH t AS (
    SELECT * FROM prepare_orders WHERE season = 'autumn' AND device_type_canonical IN ('mobile', 'desktop')
),
l AS (
    SELECT 'age_limit' AS covariate, device_type_canonical AS segment, CAST(age_limit AS VARCHAR) AS value, user_id FROM t
    UNION ALL
    SELECT 'event_type_main' AS covariate, device_type_canonical AS segment, event_type_main AS value, user_id FROM t
),
u AS (SELECT covariate, segment, value, count(DISTINCT user_id) AS users FROM l GROUP BY covariate, segment, value)
SELECT covariate, segment, value, users, users::DOUBLE / sum(users) OVER (PARTITION BY covariate, segment) AS share
FROM u
