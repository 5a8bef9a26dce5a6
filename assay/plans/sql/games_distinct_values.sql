WITH l AS (
    SELECT 'platform' AS column_name, platform AS value FROM games
    UNION ALL SELECT 'genre', genre FROM games
    UNION ALL SELECT 'rating', rating FROM games
)
SELECT column_name, value, count(*) AS rows, lower(value) AS folded
FROM l
GROUP BY column_name, value
