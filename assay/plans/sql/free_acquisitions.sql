-- uses: split_companies
WITH m AS (SELECT acquired_company_id, max(price_amount) AS max_price FROM acquisitions GROUP BY acquired_company_id)
SELECT c.company_id, c.name, c.status, c.funding_total, c.funding_rounds, m.max_price
FROM split_companies c JOIN m ON m.acquired_company_id = c.company_id
WHERE c.funding_total > 0 AND c.funding_rounds > 0 AND c.status IN ('acquired', 'closed')
  AND m.max_price IS NOT NULL AND m.max_price < 2
