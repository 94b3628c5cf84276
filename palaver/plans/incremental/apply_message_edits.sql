-- uses: feed_messages
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY message_id) AS n
    FROM (SELECT DISTINCT * FROM message_edits WHERE edit_type = 'edit')
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT message_id, chat_id, sender_id, sent_at, if(n > 0, new_body, body) AS body,
       coalesce(n, 0) AS n_edits, edited_at
FROM feed_messages LEFT JOIN latest USING (message_id)
WHERE message_id NOT IN (SELECT message_id FROM message_edits WHERE edit_type = 'delete')
