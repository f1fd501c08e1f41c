-- Mean and count of non-null stars per business.
SELECT business_id, avg(stars) AS avg_stars, CAST(count(*) AS BIGINT) AS review_count
FROM reviews WHERE business_id IS NOT NULL AND stars IS NOT NULL GROUP BY business_id
