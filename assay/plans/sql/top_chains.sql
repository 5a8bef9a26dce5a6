-- uses: prepare_venues
WITH c AS (
    SELECT name_key, count(*) AS venues, avg(rating) AS rating_mean FROM prepare_venues WHERE chain = 1 GROUP BY name_key
),
t AS (SELECT *, row_number() OVER (ORDER BY venues DESC, name_key ASC) AS position FROM c QUALIFY position <= 15),
f AS (SELECT lower(name_key) AS name_key, arg_min(category, id) AS category FROM prepare_venues GROUP BY lower(name_key))
SELECT t.position::INTEGER AS position, t.name_key, t.venues, t.rating_mean, coalesce(f.category, 'other') AS category
FROM t LEFT JOIN f ON f.name_key = t.name_key
