WITH s AS (SELECT DISTINCT * FROM app_sessions)
SELECT session_date, test_group,
       count(*) AS sessions,
       count(*) FILTER (WHERE page_counter >= 4) AS successes,
       (count(*) FILTER (WHERE page_counter >= 4))::DOUBLE / count(*) AS success_rate
FROM s
GROUP BY session_date, test_group
