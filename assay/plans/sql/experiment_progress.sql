-- uses: experiment_plan
WITH s AS (
    SELECT * FROM app_sessions WHERE test_group IN ('A', 'B')
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY session_start_ts) = 1
),
a AS (
    SELECT test_group, count(DISTINCT user_id) AS users, count(*) AS sessions, min(session_date) AS first_day,
           max(session_date) AS last_day, count(DISTINCT session_date) AS days_observed
    FROM s GROUP BY test_group
)
SELECT a.test_group, a.users, a.sessions, a.first_day, a.last_day,
       (a.last_day - a.first_day + 1)::BIGINT AS days_elapsed, a.days_observed::BIGINT AS days_observed,
       p.n_per_arm_ceil, p.days AS planned_days, a.users::DOUBLE / p.n_per_arm_ceil AS sample_reached,
       greatest(p.days - (a.last_day - a.first_day + 1), 0)::BIGINT AS days_left
FROM a, experiment_plan p
