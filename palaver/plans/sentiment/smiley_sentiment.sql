-- uses: message_scores
SELECT chat_id, scope, sender, sum(n_smileys)::BIGINT AS n_smileys,
       sum(n_rated)::BIGINT AS n_scored, sum(smiley_score)::BIGINT AS score,
       score / nullif(n_scored, 0) AS mean_score
FROM message_scores GROUP BY chat_id, scope, sender
