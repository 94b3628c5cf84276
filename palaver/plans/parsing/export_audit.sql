-- uses: parsed_lines
WITH lines AS (
    SELECT *, lag(if(is_header, day, NULL) IGNORE NULLS)
              OVER (PARTITION BY chat_id ORDER BY line_no) AS day_before
    FROM parsed_lines
)
SELECT chat_id, count(*) AS n_lines,
       count(*) FILTER (seq IS NULL) AS n_preamble,
       count(*) FILTER (seq < line_no) AS n_continuation,
       count(*) FILTER (is_header AND kind = 'message') AS n_message,
       count(*) FILTER (is_header AND kind = 'notification') AS n_notification,
       count(*) FILTER (is_header AND kind = 'malformed') AS n_malformed,
       count(*) FILTER (is_header AND day IS NULL) AS n_bad_date,
       count(*) FILTER (is_header AND day < day_before) AS n_backward,
       max(line_no) - min(line_no) + 1 - count(*) AS n_missing
FROM lines GROUP BY ALL
