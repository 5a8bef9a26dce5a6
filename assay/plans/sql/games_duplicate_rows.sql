SELECT name, platform, year_of_release, genre, na_sales, eu_sales, jp_sales, other_sales, critic_score,
       user_score, rating, count(*) AS copies
FROM games
GROUP BY name, platform, year_of_release, genre, na_sales, eu_sales, jp_sales, other_sales, critic_score,
         user_score, rating
HAVING count(*) > 1
