-- uses: message_terms
WITH counts AS (
    SELECT chat_id, term, count(*) AS n, count(*) OVER (PARTITION BY term) AS n_chats
    FROM message_terms GROUP BY chat_id, term
), scored AS (
    SELECT *, n * ln((SELECT count(DISTINCT chat_id) FROM counts) / n_chats) AS score FROM counts
)
SELECT chat_id,
       row_number() OVER (PARTITION BY chat_id ORDER BY round(score, 9) DESC, term)::INT AS rank,
       term, n, n_chats, score
FROM scored QUALIFY rank <= 10
