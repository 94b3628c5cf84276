-- Conversation turns in the common message columns.
SELECT conv_id AS chat_id, turn AS seq, NULL::VARCHAR AS date_raw, NULL::VARCHAR AS time_raw,
       NULL::DATE AS day, coalesce(role, 'unavailable') AS sender, coalesce(text, '') AS text,
       'message' AS kind, text IS NOT DISTINCT FROM '<Media omitted>' AS is_media
FROM (SELECT DISTINCT * FROM conversations)
