-- Mean stars of every business before and after merging the landed reviews, with current details.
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
), business_lines AS (
    SELECT *, string_split(rtrim(line, chr(13)), '::') AS f,
           regexp_matches(line, '^[ \t\r\n]*$') AS blank
    FROM business_feed
), landed AS (
    SELECT file_name, line_no, arrived_at, f[1] AS business_id, f[2] AS full_address, f[3] AS categories
    FROM business_lines WHERE NOT blank AND len(list_filter(f[3:], lambda x: x <> '')) > 0
), latest AS (
    SELECT business_id, full_address, categories FROM landed
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
), stored AS (
    SELECT business_id, full_address, categories FROM businesses
    QUALIFY row_number() OVER (PARTITION BY business_id
                               ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) = 1
), updated AS (
    SELECT * FROM latest
    UNION ALL
    SELECT * FROM stored WHERE business_id NOT IN (SELECT business_id FROM latest)
), before AS (
    SELECT business_id, avg(stars) AS previous_avg_stars FROM reviews WHERE stars IS NOT NULL GROUP BY 1
), after AS (
    SELECT business_id, count(*) AS rated_rows, avg(stars) AS avg_stars
    FROM merged WHERE business_id IS NOT NULL AND stars IS NOT NULL GROUP BY 1
)
SELECT business_id, full_address, categories, rated_rows, avg_stars, previous_avg_stars
FROM after LEFT JOIN before USING (business_id) LEFT JOIN updated USING (business_id)
