-- uses: prepare_venues
SELECT category, count(*) FILTER (WHERE chain = 0) AS independent, count(*) FILTER (WHERE chain = 1) AS chained,
       (count(*) FILTER (WHERE chain = 1))::DOUBLE / (count(*) FILTER (WHERE chain = 0) + count(*) FILTER (WHERE chain = 1))
           AS chained_share
FROM prepare_venues
WHERE chain IS NOT NULL
GROUP BY category
