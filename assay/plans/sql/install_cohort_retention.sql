WITH installs AS (
    SELECT user_id, min(install_date) AS install_date FROM app_sessions GROUP BY user_id
),
period AS (SELECT min(session_date) AS first_day, max(session_date) AS last_day FROM app_sessions),
cohorts AS (
    SELECT install_date, count(*) AS users FROM installs, period
    WHERE install_date BETWEEN first_day AND last_day GROUP BY install_date
),
grid AS (
    SELECT install_date, users, unnest(range(date_diff('day', install_date, last_day) + 1))::INTEGER AS day_no
    FROM cohorts, period
),
active AS (
    SELECT i.install_date, date_diff('day', i.install_date, s.session_date) AS day_no, count(DISTINCT user_id) AS active_users
    FROM app_sessions s JOIN installs i USING (user_id) GROUP BY ALL
)
SELECT g.install_date, g.day_no, g.users, coalesce(a.active_users, 0) AS active_users,
       coalesce(a.active_users, 0) / g.users AS retention
FROM grid g LEFT JOIN active a ON a.install_date = g.install_date AND a.day_no = g.day_no
