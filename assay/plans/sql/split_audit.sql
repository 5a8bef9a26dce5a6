-- uses: split_companies, split_rounds
WITH s AS (
    SELECT 'companies' AS part, 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM company_rounds) AS rows_after
    UNION ALL SELECT 'companies', 2, 'company_part_not_null', (
        SELECT count(*) FROM company_rounds
        WHERE NOT (company_id IS NULL AND name IS NULL AND category_code IS NULL AND status IS NULL AND founded_at IS NULL
                   AND closed_at IS NULL AND network_username IS NULL AND country_code IS NULL
                   AND investment_rounds IS NULL AND funding_rounds IS NULL AND funding_total IS NULL AND milestones IS NULL))
    UNION ALL SELECT 'companies', 3, 'one_row_per_company', (SELECT count(*) FROM split_companies)
    UNION ALL SELECT 'rounds', 1, 'raw', (SELECT count(*) FROM company_rounds)
    UNION ALL SELECT 'rounds', 2, 'round_part_not_null', (
        SELECT count(*) FROM company_rounds
        WHERE NOT (funding_round_id IS NULL AND company_id_2 IS NULL AND funded_at IS NULL AND funding_round_type IS NULL
                   AND raised_amount IS NULL AND participants IS NULL AND is_first_round IS NULL AND is_last_round IS NULL))
    UNION ALL SELECT 'rounds', 3, 'one_row_per_round', (SELECT count(*) FROM split_rounds)
),
b AS (SELECT *, coalesce(lag(rows_after) OVER (PARTITION BY part ORDER BY stage_no), rows_after) AS rows_before FROM s)
SELECT part, stage_no::INTEGER AS stage_no, stage, rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CASE WHEN rows_before = 0 THEN NULL ELSE 100.0::DOUBLE * (rows_before - rows_after) / rows_before END AS pct_removed
FROM b
