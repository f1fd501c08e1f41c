-- Review ids whose rows differ.
WITH d AS (
    SELECT review_id, count(*) AS n FROM reviews
    GROUP BY review_id, user_id, business_id, stars, review_text, reviewed_at, ingested_at
)
SELECT review_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM d GROUP BY review_id HAVING count(*) > 1
