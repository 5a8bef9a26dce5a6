WITH s AS (SELECT DISTINCT * FROM app_sessions),
n AS (SELECT user_id, count(*) AS n FROM s GROUP BY user_id),
top AS (SELECT user_id FROM n ORDER BY n DESC, user_id ASC LIMIT 1)
SELECT s.user_id, s.session_id, s.session_start_ts, s.session_date, s.page_counter,
       row_number() OVER (PARTITION BY s.user_id ORDER BY s.session_start_ts, s.session_id)::INTEGER AS session_number
FROM s JOIN top ON s.user_id = top.user_id
