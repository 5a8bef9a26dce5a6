-- uses: split_companies
WITH t AS (
    SELECT 'company_id' AS column_name, 'bigint' AS old_type, min(company_id)::DOUBLE AS mn, max(company_id)::DOUBLE AS mx,
           count(company_id) AS n, 0 AS lossy FROM split_companies
    UNION ALL
    SELECT 'investment_rounds', 'int', min(investment_rounds)::DOUBLE, max(investment_rounds)::DOUBLE,
           count(investment_rounds), 0 FROM split_companies
    UNION ALL
    SELECT 'funding_rounds', 'int', min(funding_rounds)::DOUBLE, max(funding_rounds)::DOUBLE, count(funding_rounds), 0
    FROM split_companies
    UNION ALL
    SELECT 'funding_total', 'double', min(funding_total), max(funding_total), count(funding_total),
           count(*) FILTER (WHERE funding_total IS NOT NULL
                            AND TRY_CAST(TRY_CAST(funding_total AS FLOAT) AS DOUBLE) IS DISTINCT FROM funding_total)
    FROM split_companies
    UNION ALL
    SELECT 'milestones', 'int', min(milestones)::DOUBLE, max(milestones)::DOUBLE, count(milestones), 0 FROM split_companies
)
SELECT column_name, old_type,
       CASE WHEN n = 0 THEN old_type
            WHEN old_type = 'double' THEN CASE WHEN lossy = 0 THEN 'float' ELSE 'double' END
            WHEN mn >= -128 AND mx <= 127 THEN 'tinyint'
            WHEN mn >= -32768 AND mx <= 32767 THEN 'smallint'
            WHEN mn >= -2147483648 AND mx <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS new_type,
       mn AS min_value, mx AS max_value
FROM t
