-- uses: parsed_lines
WITH texts AS (
    SELECT chat_id, seq,
           string_agg(if(is_header, first_text, line), chr(10) ORDER BY line_no) AS text
    FROM parsed_lines GROUP BY ALL
)
SELECT chat_id, seq, date_raw, time_raw, day, sender, text, kind,
       text = '<Media omitted>' AS is_media
FROM parsed_lines JOIN texts USING (chat_id, seq)
WHERE is_header
