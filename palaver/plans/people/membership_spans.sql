-- uses: assemble_messages
WITH notices AS (
    SELECT chat_id, seq, day, split_part(text, chr(10), 1) AS line,
           CASE WHEN line LIKE '% added %' THEN 'added' WHEN line LIKE '% removed %' THEN 'removed'
                WHEN line LIKE '% joined' THEN 'joined' WHEN line LIKE '% left' THEN 'left'
           END AS verb,
           if(verb IN ('added', 'removed'),
              substr(line, strpos(line, ' ' || verb || ' ') + length(verb) + 2),
              substr(line, 1, length(line) - length(verb) - 1)) AS member,
           verb IN ('added', 'joined') AS enters
    FROM assemble_messages WHERE kind = 'notification'
), changes AS (
    SELECT * FROM notices WHERE verb IS NOT NULL
    QUALIFY enters IS DISTINCT FROM lag(enters) OVER (PARTITION BY chat_id, member ORDER BY seq)
), stays AS (
    SELECT chat_id, member,
           if(enters, seq, NULL) AS from_seq, if(enters, lead(seq) OVER own, seq) AS to_seq,
           if(enters, day, NULL) AS from_day, if(enters, lead(day) OVER own, day) AS to_day
    FROM changes
    WINDOW own AS (PARTITION BY chat_id, member ORDER BY seq)
    QUALIFY enters OR row_number() OVER own = 1
)
SELECT chat_id, member,
       row_number() OVER (PARTITION BY chat_id, member ORDER BY from_seq NULLS FIRST)::INT AS stay,
       from_seq, to_seq, from_day, to_day,
       (SELECT count(*) FROM assemble_messages m
        WHERE m.chat_id = s.chat_id AND m.sender = s.member AND m.kind = 'message'
          AND m.seq BETWEEN coalesce(from_seq, m.seq) AND coalesce(to_seq, m.seq)) AS n_messages
FROM stays s
