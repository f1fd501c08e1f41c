-- All reviews, and the first landed line of every review id that they lack.
WITH parsed AS (
    SELECT file_name, line_no, line, arrived_at, string_split(line, '::') AS f,
           regexp_matches(line, '^[ \t\n\v\f\r]*$') AS blank
    FROM review_feed
), typed AS (
    SELECT *, len(f) >= 4 AS enough,
           CASE WHEN regexp_matches(f[4], '^[ \t\r\n]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*$')
                THEN TRY_CAST(regexp_extract(f[4], '^[ \t\r\n]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*$', 1) AS DOUBLE)
           END AS stars
    FROM parsed
), valid AS (
    SELECT file_name, line_no, f[1] AS review_id, f[2] AS user_id, f[3] AS business_id, stars, arrived_at
    FROM typed WHERE NOT blank AND enough AND stars IS NOT NULL
), added AS (
    SELECT * FROM valid WHERE review_id NOT IN (SELECT review_id FROM reviews)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at, file_name, line_no) = 1
), merged AS (
    SELECT review_id, user_id, business_id, stars, review_text, reviewed_at, ingested_at, 'reviews' AS source
    FROM reviews
    UNION ALL
    SELECT review_id, user_id, business_id, stars, NULL, NULL, arrived_at, 'feed' FROM added
)
SELECT * FROM merged
