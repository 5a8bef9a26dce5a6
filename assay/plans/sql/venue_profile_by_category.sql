-- uses: prepare_venues
WITH b AS (
    SELECT category, count(*) AS venues, count(*) FILTER (WHERE chain = 1) AS chain_venues, avg(rating) AS rating_mean,
           quantile_cont(rating, 0.5) AS rating_median, quantile_cont(seats, 0.5) AS seats_median,
           quantile_cont(middle_avg_bill, 0.5) AS bill_median
    FROM prepare_venues GROUP BY category
),
c AS (SELECT category, rating, count(*) AS n FROM prepare_venues WHERE rating IS NOT NULL GROUP BY category, rating),
m AS (SELECT category, rating AS rating_mode FROM c QUALIFY row_number() OVER (PARTITION BY category ORDER BY n DESC, rating ASC) = 1)
SELECT b.category, b.venues, b.venues::DOUBLE / sum(b.venues) OVER () AS share, b.chain_venues,
       b.chain_venues::DOUBLE / b.venues AS chain_share, m.rating_mode, b.rating_median, b.rating_mean,
       b.seats_median, b.bill_median
FROM b LEFT JOIN m ON m.category IS NOT DISTINCT FROM b.category
