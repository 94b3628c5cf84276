-- uses: posts
SELECT chat_id, session_no, min(sent_at) AS started_at, max(sent_at) AS ended_at,
       count(*) AS n_posts, count(DISTINCT sender_id) AS n_senders,
       arg_min(sender_id, place) AS first_sender_id, arg_max(sender_id, place) AS last_sender_id
FROM posts GROUP BY ALL
