-- uses: prepare_orders
SELECT month,
       count(*) FILTER (WHERE event_type_main = 'concerts') AS concerts,
       count(*) FILTER (WHERE event_type_main = 'theatre') AS theatre,
       count(*) FILTER (WHERE event_type_main = 'stand-up') AS stand_up,
       count(*) FILTER (WHERE event_type_main = 'sport') AS sport,
       count(*) FILTER (WHERE event_type_main = 'exhibitions') AS exhibitions,
       count(*) FILTER (WHERE event_type_main = 'cinema') AS cinema,
       count(*) FILTER (WHERE event_type_main = 'other') AS other,
       count(*) AS total
FROM prepare_orders
GROUP BY month
