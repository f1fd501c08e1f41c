WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, business_id, epoch_us(reviewed_at) AS at
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND reviewed_at IS NOT NULL
),
pairs AS (
    SELECT a.user_id AS a, b.user_id AS b
    FROM visits a JOIN visits b ON a.business_id = b.business_id AND a.user_id <> b.user_id
    WHERE abs(a.at - b.at) <= 7 * 86400000000
    GROUP BY ALL
    HAVING count(DISTINCT a.business_id) >= 2
),
reach AS (
    SELECT a AS user_id, a AS other FROM pairs
    UNION
    SELECT r.user_id, p.b FROM reach r JOIN pairs p ON r.other = p.a
),
rings AS (SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY user_id)
SELECT user_id, ring_id, ring_size, (SELECT count(*) FROM pairs p WHERE p.a = r.user_id) AS linked_users
FROM rings r
