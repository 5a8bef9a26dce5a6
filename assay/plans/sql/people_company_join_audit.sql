-- uses: split_companies
WITH l AS (SELECT company_id AS k, count(*) AS n FROM people GROUP BY company_id),
r AS (SELECT company_id AS k, count(*) AS n FROM split_companies GROUP BY company_id)
SELECT (SELECT sum(n) FROM l)::BIGINT AS left_rows,
       coalesce((SELECT sum(n) FROM l WHERE k IS NULL), 0)::BIGINT AS left_nulls,
       (SELECT count(k) FROM l)::BIGINT AS left_distinct,
       (SELECT count(*) FROM l WHERE k IS NOT NULL AND n > 1)::BIGINT AS left_repeated_keys,
       (SELECT sum(n) FROM r)::BIGINT AS right_rows,
       coalesce((SELECT sum(n) FROM r WHERE k IS NULL), 0)::BIGINT AS right_nulls,
       (SELECT count(k) FROM r)::BIGINT AS right_distinct,
       (SELECT count(*) FROM l JOIN r ON l.k = r.k)::BIGINT AS shared_keys,
       coalesce((SELECT sum(l.n * r.n) FROM l JOIN r ON l.k = r.k), 0)::BIGINT AS join_rows
