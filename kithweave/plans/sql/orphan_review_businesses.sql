-- Business ids of reviews missing from the business file.
SELECT business_id, CAST(count(*) AS BIGINT) AS review_rows FROM reviews
WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses)
GROUP BY business_id
