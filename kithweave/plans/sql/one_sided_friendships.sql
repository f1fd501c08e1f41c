-- Listed friendships the friend does not list back.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
)
SELECT a.user_id, a.friend_id,
       EXISTS (SELECT 1 FROM friend_lists f WHERE f.user_id = a.friend_id) AS friend_has_line
FROM arcs a
WHERE NOT EXISTS (SELECT 1 FROM arcs b WHERE b.user_id = a.friend_id AND b.friend_id = a.user_id)
