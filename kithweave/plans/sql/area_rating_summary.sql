-- Review rows and mean stars of every business located in 'Palo Alto'.
WITH area AS (SELECT DISTINCT business_id FROM businesses WHERE contains(full_address, 'Palo Alto'))
SELECT a.business_id, CAST(count(r.business_id) AS BIGINT) AS review_rows, avg(r.stars) AS avg_stars
FROM area a LEFT JOIN reviews r USING (business_id) GROUP BY a.business_id
