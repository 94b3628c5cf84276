-- Each post once, with its place in its chat, the post before it and its session.
-- uses: feed_messages
WITH ordered AS (
    SELECT *, row_number() OVER chat AS place,
           lag(message_id) OVER chat AS prev_id, lag(sender_id) OVER chat AS prev_sender_id,
           (epoch_us(sent_at) - epoch_us(lag(sent_at) OVER chat)) / 1e6 AS seconds
    FROM feed_messages
    WHERE sender_id IS NOT NULL AND sent_at IS NOT NULL AND msg_type IS DISTINCT FROM 'system'
    WINDOW chat AS (PARTITION BY chat_id ORDER BY sent_at, message_id)
)
SELECT *,
       1 + count(*) FILTER (seconds > 1800) OVER (PARTITION BY chat_id ORDER BY place) AS session_no
FROM ordered
