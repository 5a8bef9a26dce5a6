WITH s AS (SELECT DISTINCT session_id, user_id, session_start_ts FROM app_sessions)
SELECT session_id, user_id, session_start_ts,
       row_number() OVER (PARTITION BY user_id ORDER BY session_start_ts, session_id)::INTEGER AS session_number
FROM s
