-- Listed ids without a line of their own.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
)
SELECT friend_id, CAST(count(*) AS BIGINT) AS listed_by FROM arcs
WHERE friend_id NOT IN (SELECT user_id FROM friend_lists)
GROUP BY friend_id
