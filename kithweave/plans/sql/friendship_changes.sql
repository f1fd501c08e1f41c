-- Listed friendships that only one of the two snapshots has.
WITH tok AS (
    SELECT user_id, unnest(string_split(friends, ',')) AS friend_id, 'removed' AS change FROM friend_lists
    UNION ALL
    SELECT user_id, unnest(string_split(friends, ',')), 'added' FROM friend_lists_later
)
SELECT user_id, friend_id, min(change) AS change FROM tok
WHERE friend_id <> '' AND friend_id <> user_id
GROUP BY user_id, friend_id HAVING count(DISTINCT change) = 1
