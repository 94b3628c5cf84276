-- uses: posts
WITH tones AS (
    SELECT message_id,
           CASE sign(sum(score)) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative'
                ELSE 'neutral' END AS tone
    FROM (SELECT message_id, unnest(string_split(coalesce(body, ''), ' ')) AS token FROM posts)
    LEFT JOIN word_scores ON word = token AND word <> ''
    GROUP BY message_id
)
SELECT chat_id, asked.tone, count(*) AS n_answered,
       avg((asked.tone = own.tone)::INT) AS same_tone_share, median(seconds) AS median_seconds
FROM posts p
JOIN tones own ON own.message_id = p.message_id
JOIN tones asked ON asked.message_id = p.prev_id
WHERE sender_id <> prev_sender_id
GROUP BY ALL
