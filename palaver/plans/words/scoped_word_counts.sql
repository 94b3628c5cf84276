-- uses: scoped_tokens
SELECT chat_id, scope, sender, token AS word, count(*) AS n, count(DISTINCT seq) AS n_messages,
       count(*) / sum(count(*)) OVER (PARTITION BY chat_id, sender) AS share
FROM scoped_tokens WHERE is_word GROUP BY chat_id, scope, sender, token
