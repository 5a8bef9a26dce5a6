-- uses: split_companies
WITH c AS (SELECT status, funding_rounds::DOUBLE AS r, funding_rounds FROM split_companies WHERE funding_rounds IS NOT NULL),
g AS (SELECT quantile_cont(r, 0.9) AS global_p90, quantile_cont(r, 0.99) AS global_p99 FROM c)
SELECT c.status, count(*) AS companies, min(c.funding_rounds)::INTEGER AS min, quantile_cont(c.r, 0.5) AS median,
       avg(c.r) AS mean, max(c.funding_rounds)::INTEGER AS max, quantile_cont(c.r, 0.9) AS status_p90,
       quantile_cont(c.r, 0.99) AS status_p99, g.global_p90, g.global_p99
FROM c, g
WHERE c.status IS NOT NULL
GROUP BY c.status, g.global_p90, g.global_p99
