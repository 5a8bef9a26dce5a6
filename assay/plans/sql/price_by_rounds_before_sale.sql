-- uses: split_rounds, acquisitions_dedup
SELECT rounds_before, count(*) AS deals, count(*) FILTER (price_amount >= 2) AS priced_deals,
       quantile_cont(price_amount, 0.5) FILTER (price_amount >= 2) AS median_price
FROM (
    SELECT d.price_amount, (SELECT count(*) FROM split_rounds r
                            WHERE r.company_id_2 = d.acquired_company_id AND r.funded_at < d.acquired_at) AS rounds_before
    FROM acquisitions_dedup d
    WHERE d.acquired_at IS NOT NULL
)
GROUP BY rounds_before
