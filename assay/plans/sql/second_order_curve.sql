-- uses: prepare_orders
WITH o AS (
    SELECT user_id, created_dt_msk AS day, device_type_canonical AS device,
           row_number() OVER (PARTITION BY user_id ORDER BY created_dt_msk, created_ts_msk, order_id) AS k
    FROM prepare_orders
),
u AS (
    SELECT a.device, b.day IS NOT NULL AS back,
           coalesce(b.day, (SELECT max(day) FROM o)) - a.day AS days
    FROM o a LEFT JOIN o b ON a.user_id = b.user_id AND b.k = 2 WHERE a.k = 1
),
d AS (SELECT device, days, count(*) FILTER (back) AS returned FROM u GROUP BY ALL HAVING count(*) FILTER (back) > 0),
r AS (SELECT d.*, (SELECT count(*) FROM u WHERE u.device = d.device AND u.days >= d.days) AS at_risk FROM d)
SELECT device, days::INTEGER AS day_no, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY device ORDER BY days) AS returned_share
FROM r
