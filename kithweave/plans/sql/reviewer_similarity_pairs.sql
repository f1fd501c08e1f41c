-- Ten reviewer pairs with the most businesses in common.
WITH ub AS (
    SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)
SELECT x.user_id AS user_a, y.user_id AS user_b, CAST(count(*) AS BIGINT) AS shared_businesses
FROM ub x JOIN ub y ON x.business_id = y.business_id AND x.user_id < y.user_id
GROUP BY 1, 2 ORDER BY shared_businesses DESC, user_a, user_b LIMIT 10
