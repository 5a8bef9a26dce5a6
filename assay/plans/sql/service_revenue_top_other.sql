-- uses: prepare_orders
WITH a AS (
    SELECT service_name, coalesce(sum(revenue_rub), 0) AS revenue_rub
    FROM prepare_orders WHERE service_name IS NOT NULL GROUP BY service_name
),
r AS (SELECT *, row_number() OVER (ORDER BY revenue_rub DESC, service_name ASC) AS pos FROM a),
u AS (
    SELECT pos AS position, service_name, revenue_rub FROM r WHERE pos <= 7
    UNION ALL
    SELECT 8, 'other', sum(revenue_rub) FROM r WHERE pos > 7 HAVING count(*) > 0
)
SELECT position::INTEGER AS position, service_name, revenue_rub, revenue_rub / sum(revenue_rub) OVER () AS share
FROM u
