-- uses: posts
WITH days AS (
    SELECT chat_id, sender_id, sent_at::DATE AS day
    FROM posts GROUP BY chat_id, day, ROLLUP (sender_id)
), runs AS (
    SELECT chat_id, sender_id, island, min(day) AS first_day, max(day) AS last_day,
           count(*) AS length, max(gap) AS gap
    FROM (SELECT *, day - (row_number() OVER own)::INT AS island, day - lag(day) OVER own AS gap
          FROM days WINDOW own AS (PARTITION BY chat_id, sender_id ORDER BY day))
    GROUP BY ALL
)
SELECT chat_id, if(sender_id IS NULL, 'combined', 'individual') AS scope, sender_id,
       max(length) AS streak_days, first(first_day ORDER BY length DESC, first_day) AS streak_from,
       max(last_day) AS last_day, arg_max(length, first_day) AS latest_days,
       coalesce(max(gap), 1) AS silence_days
FROM runs GROUP BY chat_id, sender_id
