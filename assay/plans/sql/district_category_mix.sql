-- uses: prepare_venues
WITH c AS (SELECT district, category, count(*) AS venues FROM prepare_venues GROUP BY district, category)
SELECT district, category, venues, venues::DOUBLE / sum(venues) OVER (PARTITION BY district) AS share
FROM c
