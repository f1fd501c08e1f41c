-- The ten reviewers with the most rows.
SELECT user_id, CAST(count(*) AS BIGINT) AS review_rows FROM reviews WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY review_rows DESC, user_id LIMIT 10
