-- The replies of exported chats, with their delay.
-- uses: message_timestamps
SELECT chat_id, sender, sent_at, epoch(sent_at - lag(sent_at) OVER chat) / 60 AS minutes
FROM message_timestamps WHERE kind = 'message' AND sent_at IS NOT NULL
WINDOW chat AS (PARTITION BY chat_id ORDER BY seq)
QUALIFY sender <> lag(sender) OVER chat AND minutes >= 0
