-- uses: posts
WITH questions AS (
    SELECT * FROM posts WHERE regexp_matches(body, '\?[\x00-\x20]*\z')
), takeovers AS (
    SELECT * FROM posts WHERE sender_id <> prev_sender_id
)
SELECT q.message_id, q.chat_id, q.sender_id, a.message_id AS answer_id,
       (epoch_us(a.sent_at) - epoch_us(q.sent_at)) / 1e6 AS wait_seconds,
       coalesce(wait_seconds > 86400, true) AS left_hanging
FROM questions q ASOF LEFT JOIN takeovers a ON a.chat_id = q.chat_id AND a.place > q.place
