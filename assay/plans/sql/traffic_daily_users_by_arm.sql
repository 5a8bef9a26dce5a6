SELECT session_date, test_group, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM app_sessions
WHERE test_group IN ('A', 'B')
GROUP BY session_date, test_group
