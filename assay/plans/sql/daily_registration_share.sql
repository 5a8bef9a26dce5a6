SELECT session_date,
       count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN registration_flag = 1 THEN user_id END) AS registered_users,
       count(DISTINCT CASE WHEN registration_flag = 1 THEN user_id END)::DOUBLE / count(DISTINCT user_id) AS registered_share
FROM app_sessions
GROUP BY session_date
