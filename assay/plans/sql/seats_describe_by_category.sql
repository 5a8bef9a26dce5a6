-- uses: prepare_venues
SELECT category, count(seats) AS count, avg(seats) AS mean, stddev_samp(seats) AS std, min(seats) AS min,
       quantile_cont(seats, 0.25) AS p25, quantile_cont(seats, 0.5) AS median, quantile_cont(seats, 0.75) AS p75,
       max(seats) AS max
FROM prepare_venues
WHERE seats IS NOT NULL
GROUP BY category
