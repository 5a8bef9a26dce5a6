SELECT id, acquiring_company_id, acquired_company_id, price_amount, TRY_CAST(acquired_at AS DATE) AS acquired_at
FROM acquisitions
QUALIFY row_number() OVER (PARTITION BY acquiring_company_id, acquired_company_id
                           ORDER BY TRY_CAST(acquired_at AS DATE) DESC NULLS LAST, id ASC) = 1
