-- uses: scoped_tokens, load_lexicon
SELECT chat_id, seq, pos::INT AS pos, sender, token, is_long, smiley,
       token IN (SELECT word FROM load_lexicon) AS is_flagged
FROM scoped_tokens WHERE scope = 'individual' AND is_word
