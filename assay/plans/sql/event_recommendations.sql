-- uses: prepare_orders
WITH o AS (SELECT DISTINCT user_id, event_id FROM prepare_orders),
n AS (SELECT event_id, count(*) AS n FROM o GROUP BY event_id),
p AS (SELECT x.event_id AS a, y.event_id AS b, count(*) AS c FROM o x JOIN o y USING (user_id) WHERE x.event_id <> y.event_id GROUP BY ALL),
s AS (SELECT a, b, c::DOUBLE / (na.n + nb.n - c) AS score FROM p JOIN n na ON na.event_id = a JOIN n nb ON nb.event_id = b),
c AS (
    SELECT o.user_id, s.b AS event_id, s.score, s.a FROM o JOIN s ON s.a = o.event_id
    WHERE NOT EXISTS (SELECT 1 FROM o k WHERE k.user_id = o.user_id AND k.event_id = s.b)
    QUALIFY row_number() OVER (PARTITION BY o.user_id, s.b ORDER BY s.score DESC, s.a) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, event_id)::INTEGER AS position, event_id, score, a AS because_event_id
FROM c QUALIFY position <= 5
