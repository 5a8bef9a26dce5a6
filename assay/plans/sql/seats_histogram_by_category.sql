WITH f AS (SELECT category, seats FROM venues WHERE seats IS NOT NULL),
r AS (
    SELECT category,
           CASE WHEN min(seats) = max(seats) THEN min(seats) - 0.5 ELSE min(seats) END AS lo,
           CASE WHEN min(seats) = max(seats) THEN max(seats) + 0.5 ELSE max(seats) END AS hi
    FROM f GROUP BY category
),
b AS (
    SELECT f.category, least(greatest(CAST(floor((f.seats - r.lo) / (r.hi - r.lo) * 20) AS INTEGER) + 1, 1), 20) AS bin
    FROM f JOIN r ON r.category IS NOT DISTINCT FROM f.category
),
c AS (SELECT category, bin, count(*) AS cnt FROM b GROUP BY category, bin),
g AS (SELECT r.category, r.lo, r.hi, t.i AS bin FROM r, range(1, 21) t(i)),
o AS (
    SELECT g.category, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 20) AS lo,
           CASE WHEN g.bin = 20 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 20) END AS hi,
           coalesce(c.cnt, 0)::BIGINT AS count
    FROM g LEFT JOIN c ON c.category IS NOT DISTINCT FROM g.category AND c.bin = g.bin
)
SELECT category, bin, lo, hi, count, count::DOUBLE / sum(count) OVER (PARTITION BY category) AS probability FROM o
