SELECT lower(trim(instituition)) AS key, count(DISTINCT instituition) AS spellings, count(*) AS rows,
       count(DISTINCT person_id) AS people
FROM education
WHERE instituition IS NOT NULL
GROUP BY lower(trim(instituition))
HAVING count(DISTINCT instituition) > 1
