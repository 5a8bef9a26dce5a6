SELECT user_id, count(DISTINCT test_group) AS arms, count(DISTINCT session_id) AS sessions
FROM app_sessions
WHERE test_group IS NOT NULL
GROUP BY user_id
HAVING count(DISTINCT test_group) > 1
