-- Ten business pairs sharing the most reviewers.
WITH ub AS (
    SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)
SELECT x.business_id AS business_a, y.business_id AS business_b, CAST(count(*) AS BIGINT) AS shared_reviewers
FROM ub x JOIN ub y ON x.user_id = y.user_id AND x.business_id < y.business_id
GROUP BY 1, 2 ORDER BY shared_reviewers DESC, business_a, business_b LIMIT 10
