-- uses: posts
SELECT r.message_id, r.chat_id, r.sender_id, q.message_id AS quoted_id,
       q.sender_id AS quoted_sender_id,
       (epoch_us(r.sent_at) - epoch_us(q.sent_at)) / 1e6 AS delay_seconds
FROM posts r JOIN posts q ON q.message_id = r.reply_to AND q.chat_id = r.chat_id
WHERE q.sender_id <> r.sender_id AND delay_seconds BETWEEN 0 AND 86400
