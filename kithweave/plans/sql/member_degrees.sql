-- Out- and in-degree of every id of the graph.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
), ids AS (
    SELECT user_id AS id FROM friend_lists UNION SELECT friend_id FROM arcs
)
SELECT i.id AS user_id,
       CAST((SELECT count(*) FROM arcs a WHERE a.user_id = i.id) AS BIGINT) AS friend_count,
       CAST((SELECT count(*) FROM arcs a WHERE a.friend_id = i.id) AS BIGINT) AS listed_by_count,
       EXISTS (SELECT 1 FROM friend_lists f WHERE f.user_id = i.id) AS has_line
FROM ids i
