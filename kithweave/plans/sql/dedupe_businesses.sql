-- One row per business id: the greatest (address, categories) pair, nulls lowest.
WITH details AS (
    SELECT business_id, full_address, categories FROM (
        SELECT business_id, full_address, categories,
               row_number() OVER (PARTITION BY business_id
                                  ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
        FROM businesses) WHERE rn = 1
)
SELECT * FROM details
