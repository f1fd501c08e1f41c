-- Pairs that list each other, with both ordered friend lists.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
), edges AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           count(*) = 2 AS reciprocal
    FROM arcs GROUP BY 1, 2
), sets AS (
    SELECT user_id, list(friend_id ORDER BY length(friend_id), friend_id) AS friends
    FROM arcs GROUP BY user_id
)
SELECT e.user_a, e.user_b, sa.friends AS friends_a, sb.friends AS friends_b
FROM edges e JOIN sets sa ON sa.user_id = e.user_a JOIN sets sb ON sb.user_id = e.user_b
WHERE e.reciprocal
