-- Ratings of the businesses with an address that contains the area; areas are address endings.
WITH areas AS (
    SELECT DISTINCT right(full_address, 5) AS area FROM businesses WHERE length(full_address) >= 5
), inside AS (
    SELECT DISTINCT area, business_id FROM areas JOIN businesses ON contains(full_address, area)
), rated AS (
    SELECT business_id, count(*) AS n, count(stars) AS rated, sum(stars) AS stars FROM reviews GROUP BY 1
)
SELECT area, count(business_id) AS businesses, CAST(coalesce(sum(n), 0) AS BIGINT) AS review_rows,
       sum(stars) / sum(rated) AS avg_stars
FROM areas LEFT JOIN inside USING (area) LEFT JOIN rated USING (business_id) GROUP BY area
