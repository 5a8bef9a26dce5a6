-- 1.959963984540054 and 0.8416212335729143 are the standard normal quantiles at 0.975 and 0.8.
WITH d AS (
    SELECT session_date, count(DISTINCT user_id) AS users
    FROM app_sessions WHERE test_group IS NULL GROUP BY session_date
), m AS (SELECT avg(users) AS mean_daily_users FROM d),
p AS (
    SELECT 0.03::DOUBLE AS effect_size, 0.05::DOUBLE AS alpha, 0.8::DOUBLE AS power,
           2 * pow((1.959963984540054 + 0.8416212335729143) / 0.03, 2) AS n_per_arm
)
SELECT effect_size, alpha, power, n_per_arm, ceil(n_per_arm)::BIGINT AS n_per_arm_ceil, mean_daily_users,
       ceil(2 * n_per_arm / ceil(mean_daily_users))::BIGINT AS days
FROM p, m
