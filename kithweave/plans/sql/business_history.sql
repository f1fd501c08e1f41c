-- Versions of each business's details; equal details in a row are one version.
WITH business_lines AS (
    SELECT *, string_split(rtrim(line, chr(13)), '::') AS f,
           regexp_matches(line, '^[ \t\r\n]*$') AS blank
    FROM business_feed
), landed AS (
    SELECT file_name, line_no, arrived_at, f[1] AS business_id, f[2] AS full_address, f[3] AS categories
    FROM business_lines WHERE NOT blank AND len(list_filter(f[3:], lambda x: x <> '')) > 0
), stored AS (
    SELECT business_id, full_address, categories FROM businesses
    QUALIFY row_number() OVER (PARTITION BY business_id
                               ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) = 1
), steps AS (
    SELECT business_id, full_address, categories, NULL::TIMESTAMPTZ AS valid_from FROM stored
    UNION ALL
    (SELECT business_id, full_address, categories, arrived_at FROM landed
     QUALIFY row_number() OVER (PARTITION BY business_id, arrived_at ORDER BY file_name DESC, line_no DESC) = 1)
), compared AS (
    SELECT *, row_number() OVER w AS n, lag(full_address) OVER w AS address_before, lag(categories) OVER w AS categories_before
    FROM steps WINDOW w AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)
), changed AS (
    SELECT * FROM compared WHERE n = 1 OR full_address IS DISTINCT FROM address_before
                                 OR categories IS DISTINCT FROM categories_before
)
SELECT business_id, CAST(row_number() OVER w AS INTEGER) AS version, full_address, categories, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)
