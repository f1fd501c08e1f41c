-- Per business: rows, rated rows, mean/min/max stars, distinct reviewers.
SELECT business_id, CAST(count(*) AS BIGINT) AS review_rows, CAST(count(stars) AS BIGINT) AS rated_rows,
       avg(stars) AS avg_stars, min(stars) AS min_stars, max(stars) AS max_stars,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_reviewers
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
