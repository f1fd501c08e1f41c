-- One row per listed friendship with its unordered pair.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
)
SELECT user_id, friend_id, least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
FROM arcs
