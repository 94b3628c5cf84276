-- uses: assemble_messages
SELECT text, count(*) AS n_messages, count(DISTINCT chat_id) AS n_chats,
       min(day) AS first_day, max(day) AS last_day,
       first(chat_id ORDER BY day NULLS LAST, chat_id, seq) AS first_chat_id,
       first(sender ORDER BY day NULLS LAST, chat_id, seq) AS first_sender
FROM assemble_messages WHERE kind = 'message' AND length(text) >= 50
GROUP BY text HAVING n_chats > 1
