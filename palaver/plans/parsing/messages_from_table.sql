-- uses: feed_messages
SELECT message_id, chat_id,
       row_number() OVER (PARTITION BY chat_id ORDER BY sent_at NULLS LAST, message_id) AS seq,
       strftime(sent_at, '%-m/%-d/%y') AS date_raw,
       strftime(sent_at, '%-I:%M %p') AS time_raw,
       sent_at::DATE AS day,
       if(msg_type = 'system', 'Notification', coalesce(nullif(name, ''), 'unavailable')) AS sender,
       if(msg_type = 'media', '<Media omitted>',
          coalesce(regexp_replace(body, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '')) AS text,
       if(msg_type = 'system', 'notification', 'message') AS kind,
       text = '<Media omitted>' AS is_media
FROM feed_messages
LEFT JOIN (
    SELECT user_id, regexp_replace(display_name, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS name
    FROM app_users
) ON user_id = sender_id
