"""Reference SQL for the figures behind the daily stop check; DuckDB has no normal distribution for the rest."""

DAILY_RATES = """
WITH t AS (
    SELECT DISTINCT session_id, session_date, user_id, test_group AS arm, coalesce(page_counter >= 4, false)::INTEGER AS success
    FROM app_sessions WHERE test_group IN ('A', 'B')
),
d AS (SELECT DISTINCT session_date AS day FROM t),
u AS (SELECT day, arm, user_id, count(*) AS m, sum(success) AS s FROM d JOIN t ON session_date <= day GROUP BY ALL),
r AS (SELECT day, arm, count(*) AS n, sum(s) / sum(m) AS rate, sum(m) AS total FROM u GROUP BY ALL),
v AS (
    SELECT r.day, r.arm, any_value(n) AS n, any_value(rate) AS rate,
           CASE WHEN any_value(n) > 1 THEN any_value(n) / (any_value(n) - 1) * sum((s - rate * m) ** 2) / any_value(total) ** 2 END AS v
    FROM r JOIN u USING (day, arm) GROUP BY r.day, r.arm
),
p AS (
    SELECT d.day, coalesce(a.n, 0) AS users_a, coalesce(b.n, 0) AS users_b, a.rate AS rate_a, b.rate AS rate_b,
           CASE WHEN a.v + b.v > 1e-18 THEN (a.rate - b.rate) / sqrt(a.v + b.v) END AS z
    FROM d LEFT JOIN v a ON a.day = d.day AND a.arm = 'A' LEFT JOIN v b ON b.day = d.day AND b.arm = 'B'
)
SELECT day AS session_date, users_a, users_b, rate_a, rate_b, z, (SELECT count(*) FROM d) AS looks, 0.05 / (SELECT count(*) FROM d) AS threshold
FROM p
"""
