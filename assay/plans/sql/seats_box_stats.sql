-- uses: prepare_venues
WITH f AS (SELECT category, seats FROM prepare_venues WHERE seats IS NOT NULL),
q AS (
    SELECT category, count(*) AS n, quantile_cont(seats, 0.25) AS q1, quantile_cont(seats, 0.5) AS median,
           quantile_cont(seats, 0.75) AS q3
    FROM f GROUP BY category
),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT b.category, b.n, b.q1, b.median, b.q3, b.lower_fence, b.upper_fence,
       min(f.seats) FILTER (WHERE f.seats >= b.lower_fence) AS lower_whisker,
       max(f.seats) FILTER (WHERE f.seats <= b.upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE f.seats < b.lower_fence OR f.seats > b.upper_fence) AS outliers
FROM b JOIN f ON f.category IS NOT DISTINCT FROM b.category
GROUP BY b.category, b.n, b.q1, b.median, b.q3, b.lower_fence, b.upper_fence
