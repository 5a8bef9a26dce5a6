WITH q AS (
    SELECT city, count(hours) AS n, quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.5) AS median,
           quantile_cont(hours, 0.75) AS q3
    FROM reading_hours WHERE hours IS NOT NULL GROUP BY city
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.city, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(r.hours) FILTER (WHERE r.hours >= f.lower_fence) AS lower_whisker,
       max(r.hours) FILTER (WHERE r.hours <= f.upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE r.hours < f.lower_fence OR r.hours > f.upper_fence) AS outliers
FROM f JOIN reading_hours r ON r.city = f.city
GROUP BY f.city, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence
