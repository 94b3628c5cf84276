-- uses: apply_message_edits
WITH split AS (
    SELECT *, [t FOR t IN string_split(body, ' ') IF t NOT IN ('', '<Media', 'omitted>')] AS words
    FROM apply_message_edits
)
SELECT chat_id, sender_id, count(*) AS n_messages, count(edited_at) AS n_edited,
       coalesce(sum(len(words)), 0)::BIGINT AS n_words
FROM split GROUP BY ALL
