-- The ten pairs with the most common listers, ties by user_a then user_b.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
), pairs AS (
    SELECT x.friend_id AS user_a, y.friend_id AS user_b, x.user_id AS via
    FROM arcs x JOIN arcs y ON x.user_id = y.user_id AND x.friend_id < y.friend_id
), weighted AS (
    SELECT user_a, user_b, 1 AS w FROM pairs
    UNION ALL
    SELECT least(user_id, friend_id), greatest(user_id, friend_id), 0 FROM arcs
)
SELECT user_a, user_b, CAST(sum(w) AS BIGINT) AS mutual_count FROM weighted GROUP BY 1, 2
ORDER BY mutual_count DESC, user_a, user_b LIMIT 10
