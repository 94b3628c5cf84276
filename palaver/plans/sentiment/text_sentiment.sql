-- uses: message_scores
SELECT chat_id, scope, sender, sum(n_words)::BIGINT AS n_scored, sum(word_score)::BIGINT AS score,
       score / nullif(n_scored, 0) AS mean_score,
       count(*) FILTER (word_score > 0) AS n_positive,
       count(*) FILTER (word_score < 0) AS n_negative
FROM message_scores GROUP BY chat_id, scope, sender
