-- uses: reply_delays
SELECT chat_id, sender, count(*) AS n_replies, avg(minutes) AS avg_minutes,
       median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM reply_delays GROUP BY ALL
