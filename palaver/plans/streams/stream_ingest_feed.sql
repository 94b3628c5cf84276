-- uses: feed_messages
SELECT message_id, chat_id, sender_id, sent_at, msg_type, body,
       CASE WHEN sent_at IS NULL THEN 'no_time'
            WHEN coalesce(msg_type, '') NOT IN ('text', 'media', 'system') THEN 'bad_type'
            WHEN sender_id IS NULL AND msg_type <> 'system' THEN 'no_sender'
            WHEN received_at > sent_at + INTERVAL 24 HOUR THEN 'late'
            ELSE 'ok' END AS status,
       status NOT IN ('ok', 'late') AS quarantined
FROM feed_messages
