-- uses: split_companies
WITH m AS (SELECT acquired_company_id, max(price_amount) AS max_price FROM acquisitions GROUP BY acquired_company_id),
p AS (
    SELECT c.category_code, m.max_price::DOUBLE AS price
    FROM split_companies c JOIN m ON m.acquired_company_id = c.company_id
    WHERE m.max_price >= 2 AND c.category_code IS NOT NULL
)
SELECT category_code, count(*) AS companies, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS median_price,
       quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS spread
FROM p GROUP BY category_code
