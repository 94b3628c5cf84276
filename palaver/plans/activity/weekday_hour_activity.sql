-- uses: message_timestamps
WITH counts AS (
    SELECT chat_id, if(grouping(sender) = 1, 'combined', 'individual') AS scope, sender,
           isodow(sent_at)::INT AS weekday, hour(sent_at)::INT AS hour, count(*) AS n
    FROM message_timestamps WHERE kind = 'message' AND sent_at IS NOT NULL
    GROUP BY chat_id, weekday, hour, ROLLUP (sender)
)
SELECT *, n / sum(n) OVER (PARTITION BY chat_id, sender) AS share,
       row_number() OVER (PARTITION BY chat_id, sender
                          ORDER BY n DESC, weekday, hour) = 1 AS is_peak
FROM counts
