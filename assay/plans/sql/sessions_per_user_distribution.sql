WITH u AS (SELECT user_id, count(DISTINCT session_id) AS sessions FROM app_sessions GROUP BY user_id),
c AS (SELECT sessions, count(*) AS users FROM u GROUP BY sessions)
SELECT sessions, users, users::DOUBLE / sum(users) OVER () AS share
FROM c
