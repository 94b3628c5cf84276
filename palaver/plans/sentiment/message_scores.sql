-- The word scores and smiley polarities of each scoped message.
-- uses: scoped_tokens
SELECT chat_id, scope, sender, seq, day, kind,
       count(score) AS n_words, coalesce(sum(score), 0) AS word_score,
       count(t.smiley) AS n_smileys, count(polarity) AS n_rated,
       coalesce(sum(polarity), 0) AS smiley_score
FROM scoped_tokens t
LEFT JOIN word_scores w ON w.word = t.token AND w.word <> ''
LEFT JOIN smiley_scores s ON s.smiley = t.smiley
GROUP BY ALL
