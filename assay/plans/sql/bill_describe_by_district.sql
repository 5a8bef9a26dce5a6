-- uses: prepare_venues
SELECT district, count(middle_avg_bill) AS count, avg(middle_avg_bill) AS mean, stddev_samp(middle_avg_bill) AS std, min(middle_avg_bill) AS min,
       quantile_cont(middle_avg_bill, 0.25) AS p25, quantile_cont(middle_avg_bill, 0.5) AS median, quantile_cont(middle_avg_bill, 0.75) AS p75,
       max(middle_avg_bill) AS max
FROM prepare_venues
WHERE middle_avg_bill IS NOT NULL
GROUP BY district
