-- The last landed line of each business, else its greatest stored details.
WITH business_lines AS (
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
)
SELECT * FROM updated
