-- uses: assemble_messages
SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY sender)::INT AS sender_no
FROM (SELECT DISTINCT chat_id, sender FROM assemble_messages)
