-- uses: split_rounds
WITH c AS (
    SELECT company_id, min(status) AS status, min(try_cast(founded_at AS DATE)) AS founded_at, min(try_cast(closed_at AS DATE)) AS closed_at,
           min(funding_rounds) AS funding_rounds, min(funding_total) AS funding_total
    FROM company_rounds WHERE company_id IS NOT NULL GROUP BY company_id
),
w AS (
    SELECT c.*, (SELECT count(*) FROM split_rounds r WHERE r.company_id_2 = c.company_id) AS rounds,
           coalesce((SELECT sum(raised_amount) FROM split_rounds r WHERE r.company_id_2 = c.company_id), 0) AS raised,
           EXISTS (SELECT 1 FROM acquisitions a WHERE a.acquired_company_id = c.company_id) AS sold
    FROM c
),
i AS (
    SELECT 'closed_before_founded' AS rule, closed_at < founded_at AS broken FROM w
    UNION ALL SELECT 'closed_but_active', CASE WHEN closed_at IS NOT NULL THEN status <> 'closed' END FROM w
    UNION ALL SELECT 'acquired_without_deal', CASE WHEN status = 'acquired' THEN NOT sold END FROM w
    UNION ALL SELECT 'sold_but_operating', CASE WHEN sold THEN status = 'operating' END FROM w
    UNION ALL SELECT 'round_count_differs', funding_rounds <> rounds FROM w
    UNION ALL SELECT 'funding_total_differs', abs(funding_total - raised) > 1 FROM w
    UNION ALL SELECT 'round_before_founding', funded_at < founded_at FROM split_rounds LEFT JOIN c ON company_id_2 = company_id
    UNION ALL SELECT 'round_after_closing', funded_at > closed_at FROM split_rounds LEFT JOIN c ON company_id_2 = company_id
    UNION ALL SELECT 'deal_before_founding', try_cast(acquired_at AS DATE) < founded_at FROM acquisitions LEFT JOIN c ON acquired_company_id = company_id
    UNION ALL SELECT 'self_purchase', acquiring_company_id = acquired_company_id FROM acquisitions
)
SELECT rule, count(broken) AS checked, count(*) FILTER (broken) AS violations,
       count(*) FILTER (broken) / nullif(count(broken), 0) AS share
FROM i GROUP BY rule
