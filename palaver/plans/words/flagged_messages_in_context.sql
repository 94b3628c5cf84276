-- uses: assemble_messages, scoped_tokens, load_lexicon
WITH hits AS (
    SELECT chat_id, seq, count(*) AS n_hits, arg_min(token, pos) AS first_word
    FROM scoped_tokens WHERE scope = 'combined' AND token IN (SELECT word FROM load_lexicon)
    GROUP BY ALL
)
SELECT chat_id, seq, sender, text, n_hits, first_word,
       lag(sender) OVER chat AS prev_sender, lag(text) OVER chat AS prev_text,
       lead(sender) OVER chat AS next_sender, lead(text) OVER chat AS next_text
FROM assemble_messages LEFT JOIN hits USING (chat_id, seq)
WINDOW chat AS (PARTITION BY chat_id ORDER BY seq)
QUALIFY n_hits > 0
