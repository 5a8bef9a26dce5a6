-- uses: split_companies
WITH f AS (SELECT status, funding_total FROM split_companies WHERE status IS NOT NULL AND funding_total IS NOT NULL),
q AS (
    SELECT status, count(*) AS n, quantile_cont(funding_total, 0.25) AS q1, quantile_cont(funding_total, 0.5) AS median,
           quantile_cont(funding_total, 0.75) AS q3
    FROM f GROUP BY status
),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT b.status, b.n, b.q1, b.median, b.q3, b.lower_fence, b.upper_fence,
       min(f.funding_total) FILTER (WHERE f.funding_total >= b.lower_fence) AS lower_whisker,
       max(f.funding_total) FILTER (WHERE f.funding_total <= b.upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE f.funding_total < b.lower_fence OR f.funding_total > b.upper_fence) AS outliers
FROM b JOIN f ON f.status = b.status
GROUP BY b.status, b.n, b.q1, b.median, b.q3, b.lower_fence, b.upper_fence
