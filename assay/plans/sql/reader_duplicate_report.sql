WITH a AS (SELECT count(*) AS n FROM reading_hours GROUP BY puid),
b AS (SELECT count(*) AS n FROM reading_hours GROUP BY puid, city),
c AS (SELECT count(*) AS n FROM reading_hours GROUP BY city, puid, hours)
SELECT 'puid' AS subset, count(*) FILTER (WHERE n > 1) AS groups_repeated,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS surplus_rows,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_repeats FROM a
UNION ALL
SELECT 'puid_city', count(*) FILTER (WHERE n > 1), coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM b
UNION ALL
SELECT 'all_but_row_idx', count(*) FILTER (WHERE n > 1), coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM c
