WITH f AS (SELECT currency_code, revenue FROM ticket_orders WHERE isfinite(revenue)),
r AS (
    SELECT currency_code,
           CASE WHEN min(revenue) = max(revenue) THEN min(revenue) - 0.5 ELSE min(revenue) END AS lo,
           CASE WHEN min(revenue) = max(revenue) THEN max(revenue) + 0.5 ELSE max(revenue) END AS hi
    FROM f GROUP BY currency_code
),
b AS (
    SELECT f.currency_code,
           least(greatest(CAST(floor((f.revenue - r.lo) / (r.hi - r.lo) * 25) AS INTEGER) + 1, 1), 25) AS bin
    FROM f JOIN r ON r.currency_code = f.currency_code
),
c AS (SELECT currency_code, bin, count(*) AS cnt FROM b GROUP BY currency_code, bin),
g AS (SELECT r.currency_code, r.lo, r.hi, t.i AS bin FROM r, range(1, 26) t(i))
SELECT g.currency_code, g.bin::INTEGER AS bin,
       g.lo + (g.bin - 1) * ((g.hi - g.lo) / 25) AS lo,
       CASE WHEN g.bin = 25 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 25) END AS hi,
       coalesce(c.cnt, 0)::BIGINT AS count
FROM g LEFT JOIN c ON c.currency_code = g.currency_code AND c.bin = g.bin
