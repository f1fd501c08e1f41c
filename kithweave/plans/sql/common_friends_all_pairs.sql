-- Common friends of every pair that lists each other.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
), edges AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           count(*) = 2 AS reciprocal
    FROM arcs GROUP BY 1, 2
), common AS (
    SELECT e.user_a, e.user_b, xa.friend_id
    FROM edges e JOIN arcs xa ON xa.user_id = e.user_a
    JOIN arcs xb ON xb.user_id = e.user_b AND xb.friend_id = xa.friend_id
    WHERE e.reciprocal
)
SELECT e.user_a, e.user_b,
       coalesce(string_agg(c.friend_id, ',' ORDER BY length(c.friend_id), c.friend_id), '') AS mutual_friends,
       CAST(count(c.friend_id) AS BIGINT) AS mutual_count
FROM edges e LEFT JOIN common c ON c.user_a = e.user_a AND c.user_b = e.user_b
WHERE e.reciprocal
GROUP BY e.user_a, e.user_b
