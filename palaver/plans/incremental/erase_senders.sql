WITH erased AS (
    SELECT message_id FROM app_messages
    WHERE sender_id IS NOT NULL AND sender_id NOT IN (SELECT user_id FROM app_users)
)
SELECT DISTINCT * FROM (
    SELECT 'app_messages' AS source, message_id AS record_id, message_id, chat_id, sender_id,
           if(reply_to IN (FROM erased), NULL, reply_to) AS reply_to, body AS content
    FROM app_messages
    UNION ALL
    SELECT 'message_edits', edit_id, message_id, NULL, NULL, NULL, new_body FROM message_edits
    UNION ALL
    SELECT 'mood_labels', message_id, message_id, NULL, NULL, NULL, mood FROM mood_labels
)
WHERE message_id NOT IN (FROM erased)
