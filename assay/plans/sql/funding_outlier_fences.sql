-- uses: split_companies
WITH v AS (SELECT funding_total AS x FROM split_companies WHERE funding_total IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.n, f.q1, f.q3, f.lower_fence, f.upper_fence,
       avg(CASE WHEN v.x <= f.lower_fence THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS lower_pct,
       avg(CASE WHEN v.x <= f.upper_fence THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS upper_pct
FROM f, v
GROUP BY f.n, f.q1, f.q3, f.lower_fence, f.upper_fence
