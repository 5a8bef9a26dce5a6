WITH s AS (SELECT DISTINCT * FROM app_sessions WHERE test_group IS NOT NULL)
SELECT session_date, test_group,
       count(*) AS sessions,
       count(*) FILTER (WHERE page_counter >= 4) AS successes,
       (count(*) FILTER (WHERE page_counter >= 4))::DOUBLE / count(*) AS success_rate,
       count(DISTINCT user_id) AS users
FROM s
GROUP BY session_date, test_group
