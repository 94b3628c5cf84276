-- uses: feed_messages
WITH typed AS (
    SELECT *, if(is_group, 'group', 'direct') AS chat_type,
           date_trunc('month', sent_at)::DATE AS month
    FROM feed_messages LEFT JOIN chats USING (chat_id)
)
SELECT (3 - grouping(app) - grouping(chat_type) - grouping(month))::INT AS level,
       app, chat_type, month, count(*) AS n_messages,
       count(*) FILTER (msg_type = 'media') AS n_media,
       count(DISTINCT chat_id) AS n_chats, count(DISTINCT sender_id) AS n_senders
FROM typed GROUP BY ROLLUP (app, chat_type, month)
