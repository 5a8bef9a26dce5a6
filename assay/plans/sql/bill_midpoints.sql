WITH t AS (
    SELECT id,
           CASE WHEN starts_with(avg_bill, 'Средний счёт') THEN substr(avg_bill, length('Средний счёт') + 1) END AS bill_rest,
           CASE WHEN starts_with(avg_bill, 'Цена чашки капучино') THEN substr(avg_bill, length('Цена чашки капучино') + 1) END AS cup_rest
    FROM venue_prices
),
x AS (
    SELECT id, bill_rest, cup_rest,
           regexp_extract(bill_rest, '(\d+(?:[.,]\d+)?)\s*[–-]\s*(\d+(?:[.,]\d+)?)', 1) AS b_lo,
           regexp_extract(bill_rest, '(\d+(?:[.,]\d+)?)\s*[–-]\s*(\d+(?:[.,]\d+)?)', 2) AS b_hi,
           regexp_extract(bill_rest, '(\d+(?:[.,]\d+)?)', 1) AS b_one,
           regexp_extract(cup_rest, '(\d+(?:[.,]\d+)?)\s*[–-]\s*(\d+(?:[.,]\d+)?)', 1) AS c_lo,
           regexp_extract(cup_rest, '(\d+(?:[.,]\d+)?)\s*[–-]\s*(\d+(?:[.,]\d+)?)', 2) AS c_hi,
           regexp_extract(cup_rest, '(\d+(?:[.,]\d+)?)', 1) AS c_one
    FROM t
)
SELECT id,
       CASE WHEN bill_rest IS NULL THEN NULL
            WHEN b_lo <> '' THEN (TRY_CAST(replace(b_lo, ',', '.') AS DOUBLE) + TRY_CAST(replace(b_hi, ',', '.') AS DOUBLE)) / 2
            WHEN b_one <> '' THEN TRY_CAST(replace(b_one, ',', '.') AS DOUBLE) END AS middle_avg_bill,
       CASE WHEN cup_rest IS NULL THEN NULL
            WHEN c_lo <> '' THEN (TRY_CAST(replace(c_lo, ',', '.') AS DOUBLE) + TRY_CAST(replace(c_hi, ',', '.') AS DOUBLE)) / 2
            WHEN c_one <> '' THEN TRY_CAST(replace(c_one, ',', '.') AS DOUBLE) END AS middle_coffee_cup
FROM x
