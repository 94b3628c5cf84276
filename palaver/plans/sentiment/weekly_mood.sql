-- uses: message_scores, reply_delays
WITH weeks AS (
    SELECT chat_id, date_trunc('week', day)::DATE AS week, count(*) AS n_messages,
           sum(word_score)::BIGINT AS word_score, sum(smiley_score)::BIGINT AS smiley_score,
           avg(word_score + smiley_score) AS mood
    FROM message_scores WHERE scope = 'combined' AND kind = 'message' AND day IS NOT NULL
    GROUP BY ALL
), delays AS (
    SELECT chat_id, date_trunc('week', sent_at)::DATE AS week, median(minutes) AS minutes
    FROM reply_delays GROUP BY ALL
)
SELECT w.*, p.mood AS prev_mood, minutes AS median_reply_minutes
FROM weeks w
LEFT JOIN delays USING (chat_id, week)
LEFT JOIN weeks p ON p.chat_id = w.chat_id AND p.week = w.week - 7
