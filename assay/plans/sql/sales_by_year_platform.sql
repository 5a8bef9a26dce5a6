-- uses: prepare_games
WITH per AS (SELECT platform, sum(total_sales) AS s FROM prepare_games GROUP BY platform),
top AS (SELECT platform, row_number() OVER (ORDER BY s DESC, platform ASC) AS pos FROM per QUALIFY pos <= 7),
j AS (SELECT g.year_of_release, t.pos, g.total_sales FROM prepare_games g JOIN top t ON t.platform = g.platform),
y AS (SELECT DISTINCT year_of_release FROM prepare_games)
SELECT y.year_of_release,
       coalesce(sum(j.total_sales) FILTER (WHERE j.pos = 1), 0) AS p1,
       coalesce(sum(j.total_sales) FILTER (WHERE j.pos = 2), 0) AS p2,
       coalesce(sum(j.total_sales) FILTER (WHERE j.pos = 3), 0) AS p3,
       coalesce(sum(j.total_sales) FILTER (WHERE j.pos = 4), 0) AS p4,
       coalesce(sum(j.total_sales) FILTER (WHERE j.pos = 5), 0) AS p5,
       coalesce(sum(j.total_sales) FILTER (WHERE j.pos = 6), 0) AS p6,
       coalesce(sum(j.total_sales) FILTER (WHERE j.pos = 7), 0) AS p7
FROM y LEFT JOIN j ON j.year_of_release = y.year_of_release
GROUP BY y.year_of_release
