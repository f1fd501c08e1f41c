-- Review rows present more than once, with their number of copies.
SELECT review_id, user_id, business_id, stars, review_text, reviewed_at, ingested_at,
       CAST(count(*) AS BIGINT) AS copies
FROM reviews GROUP BY ALL HAVING count(*) > 1
