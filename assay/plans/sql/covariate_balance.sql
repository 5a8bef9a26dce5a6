WITH t AS (SELECT * FROM app_sessions WHERE test_group IN ('A', 'B')),
l AS (
    SELECT 'device' AS covariate, test_group, device AS value, user_id FROM t
    UNION ALL
    SELECT 'region' AS covariate, test_group, region AS value, user_id FROM t
),
u AS (SELECT covariate, test_group, value, count(DISTINCT user_id) AS users FROM l GROUP BY covariate, test_group, value)
SELECT covariate, test_group, value, users,
       users::DOUBLE / sum(users) OVER (PARTITION BY covariate, test_group) AS share
FROM u
