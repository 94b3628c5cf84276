-- The full count of every item of the eight rankings, ranked within its scope.
-- uses: scoped_messages, scoped_tokens, load_lexicon
WITH items AS (
    SELECT chat_id, scope, sender, 'sender' AS stat, author AS item FROM scoped_messages
    UNION ALL SELECT chat_id, scope, sender, 'date', date_raw FROM scoped_messages
    UNION ALL SELECT chat_id, scope, sender, 'time', time_raw FROM scoped_messages
    UNION ALL SELECT chat_id, scope, sender, 'text', text FROM scoped_messages WHERE NOT is_media
    UNION ALL SELECT chat_id, scope, sender, 'word', token FROM scoped_tokens WHERE is_word
    UNION ALL SELECT chat_id, scope, sender, 'long_word', token FROM scoped_tokens
              WHERE is_word AND is_long
    UNION ALL SELECT chat_id, scope, sender, 'flagged_word', token FROM scoped_tokens
              WHERE token IN (SELECT word FROM load_lexicon)
    UNION ALL SELECT chat_id, scope, sender, 'smiley', smiley FROM scoped_tokens
)
SELECT *, row_number() OVER (PARTITION BY chat_id, sender, stat ORDER BY n DESC, item)::INT AS rank
FROM (SELECT *, count(*) AS n FROM items WHERE item IS NOT NULL GROUP BY ALL)
