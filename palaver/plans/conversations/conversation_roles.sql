-- uses: posts, conversation_sessions
WITH turns AS (
    SELECT chat_id, sender_id, session_no, turn, count(*) AS length
    FROM (SELECT *, place - row_number() OVER own AS turn
          FROM posts WINDOW own AS (PARTITION BY chat_id, sender_id ORDER BY place))
    GROUP BY ALL
)
SELECT chat_id, sender_id, count(DISTINCT session_no) AS n_sessions,
       count(DISTINCT session_no) FILTER (sender_id = first_sender_id) AS n_started,
       count(DISTINCT session_no) FILTER (sender_id = last_sender_id) AS n_ended,
       count(DISTINCT session_no) FILTER (n_senders = 1) AS n_alone,
       count(*) AS n_turns, max(length) AS longest_turn
FROM turns JOIN conversation_sessions USING (chat_id, session_no) GROUP BY ALL
