-- uses: acquisitions_dedup
WITH f AS (SELECT price_amount FROM acquisitions_dedup WHERE price_amount IS NOT NULL),
r AS (
    SELECT CASE WHEN min(price_amount) = max(price_amount) THEN min(price_amount) - 0.5 ELSE min(price_amount) END AS lo,
           CASE WHEN min(price_amount) = max(price_amount) THEN max(price_amount) + 0.5 ELSE max(price_amount) END AS hi
    FROM f HAVING count(*) > 0
),
b AS (
    SELECT least(greatest(CAST(floor((f.price_amount - r.lo) / (r.hi - r.lo) * 25) AS INTEGER) + 1, 1), 25) AS bin
    FROM f, r
),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT r.lo, r.hi, t.i AS bin FROM r, range(1, 26) t(i))
SELECT g.bin::INTEGER AS bin,
       g.lo + (g.bin - 1) * ((g.hi - g.lo) / 25) AS lo,
       CASE WHEN g.bin = 25 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 25) END AS hi,
       coalesce(c.cnt, 0)::BIGINT AS count
FROM g LEFT JOIN c ON c.bin = g.bin
