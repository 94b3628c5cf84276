-- uses: assemble_messages
WITH people AS (
    SELECT chat_id, count(*) AS people, max(n) / sum(n) AS top_share
    FROM (SELECT chat_id, sender, count(*) AS n
          FROM assemble_messages WHERE kind = 'message' GROUP BY ALL)
    GROUP BY ALL
), totals AS (
    SELECT chat_id, count(*) AS n_messages, min(day) AS first_day, max(day) AS last_day,
           count(DISTINCT day) AS active_days
    FROM assemble_messages GROUP BY ALL
)
SELECT chat_id, title, coalesce(is_group, false) AS is_group, n_messages,
       coalesce(people, 0) AS n_people, top_share, first_day, last_day, active_days,
       NOT coalesce(is_group, false) AND n_people > 2 AS flag_mismatch
FROM totals LEFT JOIN people USING (chat_id) LEFT JOIN chats USING (chat_id)
