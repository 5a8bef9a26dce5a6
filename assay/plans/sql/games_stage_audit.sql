-- uses: prepare_games
WITH t AS (
    SELECT name, platform, year_of_release, lower(genre) AS genre, na_sales,
           TRY_CAST(trim(eu_sales) AS DOUBLE) AS eu_sales, TRY_CAST(trim(jp_sales) AS DOUBLE) AS jp_sales,
           other_sales, critic_score, TRY_CAST(trim(user_score) AS DOUBLE) AS user_score, rating
    FROM games
),
c AS (SELECT * FROM t WHERE name IS NOT NULL AND genre IS NOT NULL AND year_of_release IS NOT NULL),
s AS (
    SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM games) AS rows_after
    UNION ALL SELECT 2, 'complete_name_genre_year', (SELECT count(*) FROM c)
    UNION ALL SELECT 3, 'exact_duplicates_merged', (SELECT count(*) FROM (SELECT DISTINCT * FROM c))
    UNION ALL SELECT 4, 'period_2000_2013', (SELECT count(*) FROM prepare_games)
),
b AS (SELECT *, coalesce(lag(rows_after) OVER (ORDER BY stage_no), rows_after) AS rows_before FROM s)
SELECT stage_no::INTEGER AS stage_no, stage, rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CASE WHEN rows_before = 0 THEN NULL ELSE 100.0::DOUBLE * (rows_before - rows_after) / rows_before END AS pct_removed
FROM b
