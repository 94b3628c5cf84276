-- uses: message_scores, message_terms
WITH labelled AS (
    SELECT chat_id, seq, smiley_score > 0 AS positive
    FROM message_scores WHERE scope = 'combined' AND kind = 'message' AND smiley_score <> 0
), counts AS (
    SELECT term, count(*) FILTER (positive) AS n_positive,
           count(*) FILTER (NOT positive) AS n_negative
    FROM (SELECT DISTINCT * FROM message_terms) JOIN labelled USING (chat_id, seq)
    GROUP BY term HAVING count(*) >= 5
)
SELECT *, ln((n_positive + 1) / (SELECT count(*) + 2 FROM labelled WHERE positive))
        - ln((n_negative + 1) / (SELECT count(*) + 2 FROM labelled WHERE NOT positive)) AS score
FROM counts
