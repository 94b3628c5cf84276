-- uses: posts
WITH pairs AS (
    SELECT chat_id, sender_id, prev_sender_id AS to_sender_id, count(*) AS n,
           median(seconds) AS median_seconds
    FROM posts WHERE sender_id <> prev_sender_id GROUP BY ALL
)
SELECT p.chat_id, p.sender_id, p.to_sender_id, p.n AS n_replies, coalesce(back.n, 0) AS n_back,
       p.n / sum(p.n) OVER (PARTITION BY p.chat_id, p.sender_id) AS share, p.median_seconds
FROM pairs p
LEFT JOIN pairs back ON back.chat_id = p.chat_id
    AND back.sender_id = p.to_sender_id AND back.to_sender_id = p.sender_id
