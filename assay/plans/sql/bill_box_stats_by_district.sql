-- uses: prepare_venues
WITH f AS (SELECT district, middle_avg_bill FROM prepare_venues WHERE middle_avg_bill IS NOT NULL),
q AS (
    SELECT district, count(*) AS n, quantile_cont(middle_avg_bill, 0.25) AS q1, quantile_cont(middle_avg_bill, 0.5) AS median,
           quantile_cont(middle_avg_bill, 0.75) AS q3
    FROM f GROUP BY district
),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT b.district, b.n, b.q1, b.median, b.q3, b.lower_fence, b.upper_fence,
       min(f.middle_avg_bill) FILTER (WHERE f.middle_avg_bill >= b.lower_fence) AS lower_whisker,
       max(f.middle_avg_bill) FILTER (WHERE f.middle_avg_bill <= b.upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE f.middle_avg_bill < b.lower_fence OR f.middle_avg_bill > b.upper_fence) AS outliers
FROM b JOIN f ON f.district IS NOT DISTINCT FROM b.district
GROUP BY b.district, b.n, b.q1, b.median, b.q3, b.lower_fence, b.upper_fence
