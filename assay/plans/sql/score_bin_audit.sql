-- uses: prepare_games
SELECT DISTINCT critic_score AS value, critic_band
FROM prepare_games
WHERE critic_score IN (0, 30, 80, 101)
