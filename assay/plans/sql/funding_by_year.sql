WITH r AS (
    SELECT funded_at, raised_amount
    FROM company_rounds
    WHERE NOT (funding_round_id IS NULL AND company_id_2 IS NULL AND funded_at IS NULL AND funding_round_type IS NULL
               AND raised_amount IS NULL AND participants IS NULL AND is_first_round IS NULL AND is_last_round IS NULL)
    QUALIFY row_number() OVER (PARTITION BY company_id_2, funding_round_id
                               ORDER BY TRY_CAST(funded_at AS DATE) NULLS LAST, funding_round_type NULLS LAST,
                                        raised_amount NULLS LAST, participants NULLS LAST, is_first_round NULLS LAST,
                                        is_last_round NULLS LAST, funded_at NULLS LAST) = 1
)
SELECT TRY_CAST(split_part(funded_at, '-', 1) AS INTEGER) AS year, count(raised_amount) AS rounds,
       quantile_cont(raised_amount, 0.5) AS median_raised
FROM r
WHERE funded_at IS NOT NULL AND raised_amount IS NOT NULL
GROUP BY TRY_CAST(split_part(funded_at, '-', 1) AS INTEGER)
HAVING count(raised_amount) > 50
