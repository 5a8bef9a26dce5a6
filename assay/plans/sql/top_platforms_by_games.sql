-- uses: prepare_games
WITH per AS (SELECT platform, count(*) AS games, sum(total_sales) AS total_sales FROM prepare_games GROUP BY platform)
SELECT row_number() OVER (ORDER BY games DESC, platform ASC)::INTEGER AS position, platform, games, total_sales
FROM per
QUALIFY position <= 7
