WITH p AS (
    SELECT DISTINCT company_id, name, category_code, status, founded_at, closed_at, network_username, country_code,
           investment_rounds, funding_rounds, funding_total, milestones
    FROM company_rounds
    WHERE NOT (company_id IS NULL AND name IS NULL AND category_code IS NULL AND status IS NULL AND founded_at IS NULL
               AND closed_at IS NULL AND network_username IS NULL AND country_code IS NULL
               AND investment_rounds IS NULL AND funding_rounds IS NULL AND funding_total IS NULL AND milestones IS NULL)
)
SELECT company_id, name, category_code, status, TRY_CAST(founded_at AS DATE) AS founded_at,
       TRY_CAST(closed_at AS DATE) AS closed_at, network_username, country_code, investment_rounds, funding_rounds,
       funding_total, milestones
FROM p
QUALIFY row_number() OVER (PARTITION BY company_id
                           ORDER BY name NULLS FIRST, category_code NULLS FIRST, status NULLS FIRST, founded_at NULLS FIRST, closed_at NULLS FIRST, network_username NULLS FIRST, country_code NULLS FIRST, investment_rounds NULLS FIRST, funding_rounds NULLS FIRST, funding_total NULLS FIRST, milestones NULLS FIRST) = 1
