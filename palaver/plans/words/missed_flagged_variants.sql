-- uses: scoped_tokens, load_lexicon
WITH runs AS (
    SELECT chat_id, token,
           unnest(list_distinct(regexp_extract_all(lower(token), '[\pL\pM\pN]+'))) AS word
    FROM scoped_tokens WHERE scope = 'combined' AND token NOT IN (SELECT word FROM load_lexicon)
)
SELECT word, token, count(*) AS n, count(DISTINCT chat_id) AS n_chats
FROM runs WHERE word IN (SELECT lower(word) FROM load_lexicon) GROUP BY ALL
