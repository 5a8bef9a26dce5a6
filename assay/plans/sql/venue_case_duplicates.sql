SELECT lower(trim(name)) AS name_key, lower(trim(address)) AS address_key, count(*) AS rows,
       list_sort(list(id)) AS ids, count(DISTINCT name) AS distinct_names
FROM venues
GROUP BY lower(trim(name)), lower(trim(address))
HAVING count(*) > 1
