-- Per reviewer: rows, mean stars, businesses, first and last review time.
SELECT user_id, CAST(count(*) AS BIGINT) AS review_rows, avg(stars) AS avg_stars,
       CAST(count(DISTINCT business_id) AS BIGINT) AS businesses,
       min(reviewed_at) AS first_reviewed_at, max(reviewed_at) AS last_reviewed_at
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
