-- uses: feed_messages
SELECT chat_id, date_trunc('hour', sent_at) AS hour_start,
       count(*) FILTER (NOT late) AS n_messages,
       count(*) FILTER (NOT late AND msg_type = 'media') AS n_media,
       count(DISTINCT sender_id) FILTER (NOT late) AS n_senders,
       count(*) FILTER (late) AS n_late
FROM (SELECT *, received_at > sent_at + INTERVAL 24 HOUR AS late FROM feed_messages)
WHERE sent_at IS NOT NULL GROUP BY ALL
