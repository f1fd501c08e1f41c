-- Rows and mean stars per UTC calendar month of writing.
SELECT CAST(date_trunc('month', reviewed_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS review_rows, avg(stars) AS avg_stars
FROM reviews WHERE reviewed_at IS NOT NULL GROUP BY 1
