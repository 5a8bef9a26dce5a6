-- uses: acquisitions_dedup
WITH f AS (SELECT price_amount FROM acquisitions_dedup WHERE price_amount IS NOT NULL),
q AS (
    SELECT count(*) AS n, quantile_cont(price_amount, 0.25) AS q1, quantile_cont(price_amount, 0.5) AS median,
           quantile_cont(price_amount, 0.75) AS q3
    FROM f
),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT b.n, b.q1, b.median, b.q3, b.lower_fence, b.upper_fence,
       min(f.price_amount) FILTER (WHERE f.price_amount >= b.lower_fence) AS lower_whisker,
       max(f.price_amount) FILTER (WHERE f.price_amount <= b.upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE f.price_amount < b.lower_fence OR f.price_amount > b.upper_fence) AS outliers
FROM b JOIN f ON TRUE
GROUP BY b.n, b.q1, b.median, b.q3, b.lower_fence, b.upper_fence
