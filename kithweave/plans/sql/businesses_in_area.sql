-- Ids with an address containing 'Palo Alto', with the matching row count.
SELECT business_id, CAST(count(*) AS BIGINT) AS matching_rows FROM businesses
WHERE contains(full_address, 'Palo Alto') GROUP BY business_id
