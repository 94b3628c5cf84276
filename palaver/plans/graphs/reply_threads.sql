-- uses: feed_messages
WITH RECURSIVE links AS (
    SELECT m.message_id, m.chat_id, p.message_id AS parent
    FROM feed_messages m
    LEFT JOIN feed_messages p ON p.message_id = m.reply_to AND p.chat_id = m.chat_id
        AND (p.sent_at < m.sent_at OR (p.sent_at = m.sent_at AND p.message_id < m.message_id))
), threads AS (
    SELECT message_id, chat_id, message_id AS root_id, 0::BIGINT AS depth
    FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.message_id, l.chat_id, root_id, depth + 1
    FROM threads t JOIN links l ON l.parent = t.message_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM threads
