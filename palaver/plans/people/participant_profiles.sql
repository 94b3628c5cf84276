-- uses: assemble_messages, scoped_tokens, load_lexicon
WITH senders AS (
    SELECT chat_id, sender, count(*) AS n_messages, count(*) FILTER (is_media) AS n_media,
           count(DISTINCT day) AS active_days, min(day) AS first_day, max(day) AS last_day
    FROM assemble_messages GROUP BY ALL
), words AS (
    SELECT chat_id, sender, count(*) FILTER (is_word) AS used, count(smiley) AS smileys,
           count(*) FILTER (token IN (SELECT word FROM load_lexicon)) AS flagged
    FROM scoped_tokens WHERE scope = 'individual' GROUP BY ALL
)
SELECT chat_id, sender, row_number() OVER (PARTITION BY chat_id ORDER BY sender)::INT AS sender_no,
       n_messages, n_messages / sum(n_messages) OVER (PARTITION BY chat_id) AS share, n_media,
       coalesce(used, 0) AS n_words, coalesce(smileys, 0) AS n_smileys,
       coalesce(flagged, 0) AS n_flagged, active_days, first_day, last_day
FROM senders LEFT JOIN words USING (chat_id, sender)
