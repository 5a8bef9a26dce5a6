WITH s AS (SELECT DISTINCT * FROM app_sessions WHERE test_group IN ('A', 'B')),
m AS (
    SELECT count(*) FILTER (WHERE test_group = 'A') AS sessions_a,
           count(*) FILTER (WHERE test_group = 'B') AS sessions_b,
           avg(CASE WHEN page_counter >= 4 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) FILTER (WHERE test_group = 'A') AS rate_a,
           avg(CASE WHEN page_counter >= 4 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) FILTER (WHERE test_group = 'B') AS rate_b
    FROM s
)
SELECT sessions_a, sessions_b, rate_a, rate_b, rate_b - rate_a AS diff, abs(rate_b - rate_a) AS abs_diff,
       CASE WHEN rate_a = 0 OR rate_a IS NULL THEN NULL ELSE (rate_b - rate_a) / rate_a END AS rel_diff
FROM m
