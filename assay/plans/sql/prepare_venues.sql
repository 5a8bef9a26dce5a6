-- uses: bill_midpoints
WITH j AS (
    SELECT v.id, v.name, lower(trim(v.name)) AS name_key, lower(trim(v.address)) AS address_key, v.category,
           v.district, v.hours, v.rating, v.chain, v.seats, p.price, p.avg_bill, b.middle_avg_bill
    FROM venues v
    LEFT JOIN venue_prices p ON p.id = v.id
    LEFT JOIN bill_midpoints b ON b.id = v.id
)
SELECT id, name, name_key, address_key, category, district, hours, rating, chain, seats, price, avg_bill,
       middle_avg_bill,
       coalesce(contains(lower(hours), 'ежедневно') AND contains(lower(hours), 'круглосуточно'), false) AS is_24_7
FROM j
QUALIFY row_number() OVER (PARTITION BY name_key, address_key ORDER BY id) = 1
