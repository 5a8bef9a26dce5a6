-- uses: prepare_games
WITH l AS (
    SELECT 'critic' AS score, critic_band AS band FROM prepare_games
    UNION ALL SELECT 'user', user_band FROM prepare_games
),
c AS (SELECT score, band, count(*) AS games FROM l WHERE band IS NOT NULL GROUP BY score, band),
lv AS (
    SELECT * FROM (VALUES ('critic', 1, 'low'), ('critic', 2, 'mid'), ('critic', 3, 'high'),
                          ('user', 1, 'low'), ('user', 2, 'mid'), ('user', 3, 'high')) v(score, band_no, band)
)
SELECT lv.score, lv.band_no::INTEGER AS band_no, lv.band, coalesce(c.games, 0)::BIGINT AS games,
       coalesce(c.games, 0)::DOUBLE / sum(coalesce(c.games, 0)) OVER (PARTITION BY lv.score) AS share
FROM lv LEFT JOIN c ON c.score = lv.score AND c.band = lv.band
