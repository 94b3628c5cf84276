-- Each token of each scoped message, classified.
-- uses: scoped_messages
WITH tokens AS (
    SELECT chat_id, scope, sender, author, seq, day, kind,
           generate_subscripts(string_split(text, ' '), 1) - 1 AS pos,
           unnest(string_split(text, ' ')) AS token
    FROM scoped_messages
)
SELECT *,
       token NOT IN ('', '<Media', 'omitted>') AS is_word,
       length(regexp_replace(token, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 4 AS is_long,
       nullif(regexp_extract(token, '^([😀😁😂😄😇😉😊😋😌😍😐😘😜😝😞😬😭😳])+\z', 1), '') AS smiley
FROM tokens
