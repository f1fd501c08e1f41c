-- Ids whose rows disagree on address or categories.
SELECT business_id, CAST(count(DISTINCT (coalesce(full_address, chr(0)) || chr(1) || coalesce(categories, chr(0)), full_address IS NULL, categories IS NULL)) AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS rows
FROM businesses GROUP BY business_id
HAVING count(DISTINCT (coalesce(full_address, chr(0)) || chr(1) || coalesce(categories, chr(0)), full_address IS NULL, categories IS NULL)) > 1
