-- uses: split_rounds
SELECT c.*, coalesce(r.rounds, 0) AS rounds, coalesce(r.raised_total, 0) AS raised_total, r.first_funded_at,
       r.last_funded_at, coalesce(a.buyers, 0) AS buyers, a.max_price, coalesce(p.staff, 0) AS staff,
       coalesce(p.educated_staff, 0) AS educated_staff
FROM (
    SELECT company_id, min(name) AS name, min(category_code) AS category_code, min(country_code) AS country_code,
           min(status) AS status, min(funding_rounds) AS funding_rounds, min(funding_total) AS funding_total
    FROM company_rounds
    WHERE company_id IS NOT NULL
    GROUP BY company_id
    HAVING min(investment_rounds) > 0 OR min(funding_rounds) > 0 OR min(status) = 'acquired'
) c
LEFT JOIN (
    SELECT company_id_2 AS company_id, count(*) AS rounds, sum(raised_amount) AS raised_total,
           min(funded_at) AS first_funded_at, max(funded_at) AS last_funded_at
    FROM split_rounds GROUP BY company_id_2
) r USING (company_id)
LEFT JOIN (
    SELECT acquired_company_id AS company_id, count(DISTINCT acquiring_company_id) AS buyers, max(price_amount) AS max_price
    FROM acquisitions GROUP BY acquired_company_id
) a USING (company_id)
LEFT JOIN (
    SELECT company_id, count(*) AS staff, count(*) FILTER (id IN (SELECT person_id FROM education)) AS educated_staff
    FROM people GROUP BY company_id
) p USING (company_id)
