-- uses: prepare_games
WITH per AS (SELECT platform, sum(total_sales) AS total_sales, count(*) AS games FROM prepare_games GROUP BY platform)
SELECT row_number() OVER (ORDER BY total_sales DESC, platform ASC)::INTEGER AS position, platform, total_sales, games
FROM per
QUALIFY position <= 7
