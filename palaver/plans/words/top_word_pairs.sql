-- uses: scoped_tokens
WITH pairs AS (
    SELECT chat_id, scope, sender,
           token || ' ' || lead(token) OVER (PARTITION BY chat_id, scope, seq ORDER BY pos) AS item
    FROM scoped_tokens WHERE is_word
)
SELECT *, row_number() OVER (PARTITION BY chat_id, sender ORDER BY n DESC, item)::INT AS rank
FROM (SELECT *, count(*) AS n FROM pairs WHERE item IS NOT NULL GROUP BY ALL)
QUALIFY rank <= if(scope = 'combined', 5, 3)
