-- uses: assemble_messages
SELECT chat_id, lag(day) OVER chat AS from_day, day AS to_day, to_day - from_day AS days,
       lag(sender) OVER chat AS last_sender, sender AS first_sender, text AS first_text
FROM assemble_messages WHERE kind = 'message' AND day IS NOT NULL
WINDOW chat AS (PARTITION BY chat_id ORDER BY day, seq)
QUALIFY days >= 7
