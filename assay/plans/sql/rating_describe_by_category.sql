-- uses: prepare_venues
SELECT category, count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min,
       quantile_cont(rating, 0.25) AS p25, quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS p75,
       max(rating) AS max
FROM prepare_venues
WHERE rating IS NOT NULL
GROUP BY category
