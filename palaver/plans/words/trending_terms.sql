-- uses: message_terms
WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week, term, count(DISTINCT chat_id) AS n_chats
    FROM message_terms WHERE day IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(p.n_chats, 0) AS prev_chats, (w.n_chats + 1) / (prev_chats + 1) AS lift
    FROM weekly w LEFT JOIN weekly p ON p.term = w.term AND p.week = w.week - 7
)
SELECT week,
       row_number() OVER (PARTITION BY week ORDER BY lift DESC, n_chats DESC, term)::INT AS rank,
       term, n_chats, prev_chats, lift
FROM compared WHERE n_chats >= 2 AND n_chats > prev_chats QUALIFY rank <= 10
