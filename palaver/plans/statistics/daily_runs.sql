-- Every run of consecutive active days of every scope.
-- uses: scoped_messages
WITH days AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY chat_id, sender ORDER BY day)::INT AS island
    FROM scoped_messages
    WHERE day IS NOT NULL AND (scope = 'combined' OR kind <> 'notification')
)
SELECT chat_id, scope, sender, min(day) AS from_day, max(day) AS to_day,
       count(DISTINCT day) AS days, count(*) AS n_messages
FROM days GROUP BY chat_id, scope, sender, island
