-- Degree, triangles and clustering coefficient of every id with an edge.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id
    FROM friend_lists WHERE friends IS NOT NULL
), arcs AS (
    SELECT DISTINCT user_id, friend_id FROM tok WHERE friend_id <> '' AND friend_id <> user_id
), edges AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           count(*) = 2 AS reciprocal
    FROM arcs GROUP BY 1, 2
), tri AS (
    SELECT e1.user_a AS x, e1.user_b AS y, e2.user_b AS z
    FROM edges e1 JOIN edges e2 ON e1.user_a = e2.user_a AND e1.user_b < e2.user_b
    JOIN edges e3 ON e3.user_a = e1.user_b AND e3.user_b = e2.user_b
), deg AS (
    SELECT v, count(*) AS degree FROM (SELECT user_a AS v FROM edges UNION ALL SELECT user_b FROM edges) GROUP BY v
), per AS (
    SELECT v, count(*) AS t FROM (SELECT x AS v FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) GROUP BY v
)
SELECT d.v AS user_id, CAST(d.degree AS BIGINT) AS degree, CAST(coalesce(p.t, 0) AS BIGINT) AS triangles,
       CASE WHEN d.degree > 1 THEN coalesce(p.t, 0) / (d.degree * (d.degree - 1) / 2) END AS clustering
FROM deg d LEFT JOIN per p USING (v)
