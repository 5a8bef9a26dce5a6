-- uses: acquisitions_dedup
WITH b AS (
    SELECT CASE WHEN price_amount >= 0 AND price_amount < 1 THEN 1
                WHEN price_amount >= 1 AND price_amount < 2 THEN 2
                WHEN price_amount >= 2 AND price_amount < 1e6 THEN 3
                WHEN price_amount >= 1e6 AND price_amount < 1e8 THEN 4
                WHEN price_amount >= 1e8 AND price_amount < 3e12 THEN 5 END AS band_no
    FROM acquisitions_dedup
),
c AS (SELECT band_no, count(*) AS deals FROM b WHERE band_no IS NOT NULL GROUP BY band_no),
l AS (SELECT * FROM (VALUES (1, 'zero'), (2, 'one'), (3, 'under_1m'), (4, '1m_100m'), (5, 'over_100m')) v(band_no, band))
SELECT l.band_no::INTEGER AS band_no, l.band, coalesce(c.deals, 0)::BIGINT AS deals
FROM l LEFT JOIN c ON c.band_no = l.band_no
