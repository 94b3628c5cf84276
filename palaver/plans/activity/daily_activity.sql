-- uses: assemble_messages
WITH calendar AS (
    SELECT chat_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM assemble_messages GROUP BY chat_id
), days AS (
    SELECT chat_id, day, count(seq) AS n_messages, count(*) FILTER (is_media) AS n_media,
           count(DISTINCT sender) AS n_senders
    FROM calendar LEFT JOIN assemble_messages USING (chat_id, day) GROUP BY ALL
)
SELECT *, sum(n_messages) OVER chat::BIGINT AS running_total,
       avg(n_messages) OVER (chat ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS avg_7d,
       coalesce(n_messages >= 10 AND n_messages > 3 * avg_7d, false) AS is_peak
FROM days WINDOW chat AS (PARTITION BY chat_id ORDER BY day)
