-- Rows per stars value, null included.
SELECT stars, CAST(count(*) AS BIGINT) AS review_rows FROM reviews GROUP BY stars
