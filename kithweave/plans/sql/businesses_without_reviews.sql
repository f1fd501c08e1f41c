-- Businesses no review refers to.
SELECT DISTINCT business_id FROM businesses b
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.business_id = b.business_id)
