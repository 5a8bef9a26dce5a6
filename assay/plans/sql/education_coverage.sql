WITH educated AS (SELECT DISTINCT person_id FROM education),
s AS (
    SELECT p.company_id, (ed.person_id IS NOT NULL) AS has_edu
    FROM people p LEFT JOIN educated ed ON ed.person_id = p.id
    WHERE p.company_id IS NOT NULL
),
c AS (SELECT company_id, count(*) AS staff, count(*) FILTER (WHERE has_edu) AS with_edu FROM s GROUP BY company_id),
b AS (
    SELECT *, with_edu::DOUBLE / staff AS share_with,
           CASE WHEN staff >= 1 AND staff < 8 THEN 1 WHEN staff >= 8 AND staff < 12 THEN 2
                WHEN staff >= 12 AND staff < 400 THEN 3 END AS band_no
    FROM c
),
a AS (
    SELECT band_no, count(*) AS companies, avg(share_with) AS mean_share_with, avg(1 - share_with) AS mean_share_without
    FROM b WHERE band_no IS NOT NULL GROUP BY band_no
),
l AS (SELECT * FROM (VALUES (1, 'small'), (2, 'medium'), (3, 'large')) v(band_no, band))
SELECT l.band_no::INTEGER AS band_no, l.band, coalesce(a.companies, 0)::BIGINT AS companies,
       a.mean_share_with, a.mean_share_without
FROM l LEFT JOIN a ON a.band_no = l.band_no
