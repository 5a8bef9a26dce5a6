WITH RECURSIVE owners AS (
    SELECT acquired_company_id AS company, acquiring_company_id AS owner
    FROM acquisitions
    QUALIFY row_number() OVER (PARTITION BY acquired_company_id
                               ORDER BY TRY_CAST(acquired_at AS DATE) DESC NULLS LAST, id) = 1
),
walk AS (
    SELECT company, owner AS at, 1 AS steps, [company] AS path FROM owners
    UNION ALL
    SELECT w.company, o.owner, w.steps + 1, list_append(w.path, w.at)
    FROM walk w JOIN owners o ON w.at = o.company
    WHERE NOT list_contains(w.path, w.at)
)
SELECT o.company AS acquired_company_id, o.owner AS owner_id, w.at AS ultimate_owner_id, w.steps
FROM owners o
LEFT JOIN walk w ON w.company = o.company AND w.at NOT IN (SELECT company FROM owners)
