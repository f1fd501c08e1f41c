-- Mean stars of the 90 days before the latest review against the earlier mean.
WITH rated AS (
    SELECT business_id, stars, reviewed_at > (SELECT max(reviewed_at) FROM reviews) - INTERVAL 2160 HOUR AS recent
    FROM reviews WHERE business_id IS NOT NULL AND stars IS NOT NULL AND reviewed_at IS NOT NULL
)
SELECT business_id, avg(stars) FILTER (recent) AS recent_avg, avg(stars) FILTER (NOT recent) AS earlier_avg,
       avg(stars) FILTER (recent) - avg(stars) FILTER (NOT recent) AS drift,
       count(*) FILTER (recent) AS recent_rows, count(*) FILTER (NOT recent) AS earlier_rows
FROM rated GROUP BY business_id
