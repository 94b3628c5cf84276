-- uses: feed_messages
WITH counts AS (
    SELECT *, count(*) AS n
    FROM (SELECT chat_id, unnest(string_split(body, ' ')) AS word
          FROM feed_messages WHERE msg_type = 'text')
    WHERE word NOT IN ('', '<Media', 'omitted>') GROUP BY ALL
)
SELECT chat_id, row_number() OVER (PARTITION BY chat_id ORDER BY n DESC, word)::INT AS rank, word, n
FROM counts QUALIFY rank <= 5
