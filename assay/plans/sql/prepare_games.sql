WITH t AS (
    SELECT name, platform, year_of_release, lower(genre) AS genre, na_sales,
           TRY_CAST(trim(eu_sales) AS DOUBLE) AS eu_sales, TRY_CAST(trim(jp_sales) AS DOUBLE) AS jp_sales,
           other_sales, critic_score, TRY_CAST(trim(user_score) AS DOUBLE) AS user_score, rating
    FROM games
),
c AS (SELECT DISTINCT * FROM t WHERE name IS NOT NULL AND genre IS NOT NULL AND year_of_release IS NOT NULL),
p AS (SELECT * FROM c WHERE year_of_release >= 2000 AND year_of_release < 2014)
SELECT name, platform, CAST(year_of_release AS INTEGER) AS year_of_release, genre, na_sales, eu_sales, jp_sales,
       other_sales, critic_score, user_score, rating,
       coalesce(na_sales, 0) + coalesce(eu_sales, 0) + coalesce(jp_sales, 0) + coalesce(other_sales, 0) AS total_sales,
       CASE WHEN critic_score >= 0 AND critic_score < 30 THEN 'low'
            WHEN critic_score >= 30 AND critic_score < 80 THEN 'mid'
            WHEN critic_score >= 80 AND critic_score < 101 THEN 'high' END AS critic_band,
       CASE WHEN user_score * 10 >= 0 AND user_score * 10 < 30 THEN 'low'
            WHEN user_score * 10 >= 30 AND user_score * 10 < 80 THEN 'mid'
            WHEN user_score * 10 >= 80 AND user_score * 10 < 101 THEN 'high' END AS user_band
FROM p
