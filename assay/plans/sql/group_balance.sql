WITH c AS (
    SELECT count(DISTINCT CASE WHEN test_group = 'A' THEN user_id END) AS users_a,
           count(DISTINCT CASE WHEN test_group = 'B' THEN user_id END) AS users_b
    FROM app_sessions WHERE test_group IN ('A', 'B')
)
SELECT users_a, users_b,
       users_a::DOUBLE / (users_a + users_b) AS share_a,
       users_b::DOUBLE / (users_a + users_b) AS share_b,
       CASE WHEN users_a = 0 THEN NULL ELSE 100.0::DOUBLE * abs(users_a - users_b) / users_a END AS gap_pct
FROM c
