-- uses: feed_messages
WITH split AS (
    SELECT *, [t FOR t IN string_split(body, ' ') IF t NOT IN ('', '<Media', 'omitted>')] AS words
    FROM feed_messages
)
SELECT chat_id, sender_id, sent_at::DATE AS day, count(*) AS n_messages,
       count(*) FILTER (msg_type = 'media') AS n_media,
       coalesce(sum(len(words)), 0)::BIGINT AS n_words
FROM split GROUP BY ALL
