-- Edges of the symmetric graph, marking those both sides list.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
), edges AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           count(*) = 2 AS reciprocal
    FROM arcs GROUP BY 1, 2
)
SELECT user_a, user_b, reciprocal FROM edges
