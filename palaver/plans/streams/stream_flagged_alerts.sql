-- uses: posts, load_lexicon
WITH hits AS (
    SELECT message_id, chat_id, sender_id,
           time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS start
    FROM (SELECT *, unnest(string_split(body, ' ')) AS token FROM posts)
    WHERE token IN (SELECT word FROM load_lexicon)
)
SELECT chat_id, sender_id, start AS window_start, count(*) AS n_hits,
       count(DISTINCT message_id) AS n_posts
FROM hits GROUP BY ALL HAVING n_hits >= 3
