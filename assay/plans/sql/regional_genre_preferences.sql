-- uses: prepare_games
WITH l AS (
    SELECT platform, year_of_release, genre, unnest(['na', 'eu', 'jp', 'other']) AS market,
           unnest([na_sales, eu_sales, jp_sales, other_sales]) AS raw
    FROM prepare_games
),
k AS (SELECT * REPLACE (CASE WHEN isfinite(raw) THEN raw END AS raw) FROM l),
f AS (SELECT *, avg(raw) OVER (PARTITION BY platform, year_of_release, market) AS mean FROM k),
g AS (
    SELECT genre, market, sum(coalesce(raw, mean, 0)) AS sales, count(*) FILTER (raw IS NULL AND mean IS NOT NULL) AS filled_games
    FROM f GROUP BY genre, market
),
s AS (
    SELECT *, sales / nullif(sum(sales) OVER (PARTITION BY market), 0) AS market_share,
           sum(sales) OVER (PARTITION BY genre) / nullif(sum(sales) OVER (), 0) AS world_share
    FROM g
)
SELECT *, market_share / nullif(world_share, 0) AS preference FROM s
