-- Every review row of a business located in 'Palo Alto'.
WITH area AS (SELECT DISTINCT business_id FROM businesses WHERE contains(full_address, 'Palo Alto'))
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.review_text, r.reviewed_at, r.ingested_at
FROM reviews r WHERE r.business_id IN (SELECT business_id FROM area)
