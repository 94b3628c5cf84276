-- uses: assemble_messages
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY chat_id, sender) AS n
    FROM assemble_messages WHERE kind = 'message'
)
SELECT chat_id, seq, row_number() OVER (PARTITION BY chat_id, sender ORDER BY seq) AS message_no,
       sender, day, time_raw, text, is_media
FROM counted QUALIFY rank() OVER (PARTITION BY chat_id ORDER BY n DESC, sender) = 1
