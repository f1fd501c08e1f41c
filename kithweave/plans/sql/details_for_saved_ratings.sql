-- Saved ratings (last line of each business) with the details of its last landed line.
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
), fields AS (
    SELECT file_name, line_no, trim(string_split(line, chr(9))[1], chr(32) || chr(13) || chr(10)) AS business_id,
           string_split(line, chr(9))[2] AS field
    FROM saved_ratings
), saved AS (
    SELECT business_id, CAST(regexp_extract(field, '[^ \r\n]+') AS DOUBLE) AS avg_stars FROM fields
    WHERE regexp_matches(field, '^[ \r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \r\n]*$')
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT business_id, full_address, categories, avg_stars FROM saved LEFT JOIN latest USING (business_id)
