WITH e AS (
    SELECT person_id, max(CASE WHEN instituition IS NOT NULL THEN 1 ELSE 0 END) AS i,
           max(CASE WHEN graduated_at IS NOT NULL THEN 1 ELSE 0 END) AS g
    FROM education GROUP BY person_id
)
SELECT p.id, coalesce(e.i, 0)::INTEGER AS has_institution, coalesce(e.g, 0)::INTEGER AS has_graduation,
       (coalesce(e.i, 0) + coalesce(e.g, 0))::INTEGER AS flags
FROM people p LEFT JOIN e ON e.person_id = p.id
