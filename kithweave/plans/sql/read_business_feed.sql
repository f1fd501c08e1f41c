-- Valid landed business lines; empty fields at the end do not count.
WITH business_lines AS (
    SELECT *, string_split(rtrim(line, chr(13)), '::') AS f,
           regexp_matches(line, '^[ \t\r\n]*$') AS blank
    FROM business_feed
), landed AS (
    SELECT file_name, line_no, arrived_at, f[1] AS business_id, f[2] AS full_address, f[3] AS categories
    FROM business_lines WHERE NOT blank AND len(list_filter(f[3:], lambda x: x <> '')) > 0
)
SELECT file_name, line_no, business_id, full_address, categories FROM landed
