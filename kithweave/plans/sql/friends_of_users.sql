-- Friend sets of the hubs "0" to "3".
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
)
SELECT m.user_id,
       coalesce(list(a.friend_id ORDER BY length(a.friend_id), a.friend_id)
                FILTER (WHERE a.friend_id IS NOT NULL), []::VARCHAR[]) AS friends
FROM (SELECT DISTINCT user_id FROM friend_lists WHERE user_id IN ('0', '1', '2', '3')) m
LEFT JOIN arcs a USING (user_id)
GROUP BY m.user_id
