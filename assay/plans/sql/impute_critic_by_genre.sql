-- uses: prepare_games
SELECT name, platform, year_of_release, genre, critic_score,
       coalesce(critic_score, avg(critic_score) OVER (PARTITION BY genre)) AS critic_filled,
       (critic_score IS NULL AND avg(critic_score) OVER (PARTITION BY genre) IS NOT NULL) AS imputed
FROM prepare_games
