-- The ten members with the largest friend sets.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
)
SELECT m.user_id, CAST(count(a.friend_id) AS BIGINT) AS friend_count
FROM (SELECT DISTINCT user_id FROM friend_lists) m LEFT JOIN arcs a USING (user_id)
GROUP BY m.user_id ORDER BY friend_count DESC, m.user_id LIMIT 10
