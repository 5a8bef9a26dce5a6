SELECT test_group, page_counter, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM app_sessions
GROUP BY test_group, page_counter
