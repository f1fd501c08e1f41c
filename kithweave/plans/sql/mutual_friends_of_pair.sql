-- Common friends of the default pair: the smallest reciprocal pair led by a hub "0" to "3".
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
), pick AS (
    SELECT x.user_id AS u, x.friend_id AS v
    FROM arcs x JOIN arcs y ON x.user_id = y.friend_id AND x.friend_id = y.user_id
    WHERE x.user_id IN ('0', '1', '2', '3') AND x.user_id < x.friend_id
    ORDER BY x.user_id, x.friend_id LIMIT 1
)
SELECT p.u AS user_a, p.v AS user_b,
       coalesce((SELECT string_agg(a.friend_id, ',' ORDER BY length(a.friend_id), a.friend_id)
                 FROM arcs a JOIN arcs b ON a.friend_id = b.friend_id
                 WHERE a.user_id = p.u AND b.user_id = p.v), '') AS mutual_friends
FROM pick p
