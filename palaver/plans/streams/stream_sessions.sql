-- uses: posts
SELECT chat_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_posts,
       count(*) FILTER (msg_type = 'media') AS n_media
FROM posts GROUP BY chat_id, session_no
