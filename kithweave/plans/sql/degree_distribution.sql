-- Members per friend count.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
), deg AS (
    SELECT m.user_id, count(a.friend_id) AS d
    FROM (SELECT DISTINCT user_id FROM friend_lists) m LEFT JOIN arcs a USING (user_id)
    GROUP BY m.user_id
)
SELECT CAST(d AS BIGINT) AS friend_count, CAST(count(*) AS BIGINT) AS members FROM deg GROUP BY d
