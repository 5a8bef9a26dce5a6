WITH f AS (SELECT currency_code, revenue FROM ticket_orders WHERE isfinite(revenue)),
q AS (
    SELECT currency_code, count(*) AS n, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
           quantile_cont(revenue, 0.75) AS q3
    FROM f GROUP BY currency_code
),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT b.currency_code, b.n, b.q1, b.median, b.q3, b.lower_fence, b.upper_fence,
       min(f.revenue) FILTER (WHERE f.revenue >= b.lower_fence) AS lower_whisker,
       max(f.revenue) FILTER (WHERE f.revenue <= b.upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE f.revenue < b.lower_fence OR f.revenue > b.upper_fence) AS outliers
FROM b JOIN f ON f.currency_code = b.currency_code
GROUP BY b.currency_code, b.n, b.q1, b.median, b.q3, b.lower_fence, b.upper_fence
