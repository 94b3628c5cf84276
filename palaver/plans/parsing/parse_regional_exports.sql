-- uses: dated_lines, detect_export_formats
WITH lines AS (
    SELECT *,
           part.date <> '' AND (part.bracket = '[') = bracketed AS is_header,
           regexp_replace(line, '^[^,]*,', '') AS after_date,
           strpos(after_date, if(bracketed, ']', '-')) AS cut,
           if(cut = 0, '', substr(after_date, cut + 1)) AS rest,
           substr(after_date, 1, greatest(cut - 1, 0)) AS raw_time,
           split_part(rest, ':', 1) AS raw_sender,
           if(rest = '', after_date, regexp_replace(rest, '^[^:]*:', '')) AS raw_text,
           regexp_replace(raw_text, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS first_text,
           CASE WHEN rest = '' THEN 'malformed'
                WHEN contains(rest, ':') THEN 'message'
                ELSE 'notification' END AS kind
    FROM dated_lines JOIN detect_export_formats USING (chat_id)
), owned AS (
    SELECT *, max(line_no) FILTER (is_header) OVER (PARTITION BY chat_id ORDER BY line_no) AS seq
    FROM lines
), texts AS (
    SELECT chat_id, seq,
           string_agg(if(is_header, first_text, line), chr(10) ORDER BY line_no) AS text
    FROM owned GROUP BY ALL
)
SELECT chat_id, seq, part.date AS date_raw,
       if(rest <> '', regexp_replace(raw_time, '^[\x00- ]+|[\x00- ]+$', '', 'g'), NULL) AS time_raw,
       if(date_order = 'DMY', day_first, month_first) AS day,
       CASE kind WHEN 'malformed' THEN 'unavailable'
                 WHEN 'notification' THEN 'Notification'
                 ELSE regexp_replace(raw_sender, '^[\x00- ]+|[\x00- ]+$', '', 'g') END AS sender,
       text, kind, text = '<Media omitted>' AS is_media
FROM owned JOIN texts USING (chat_id, seq)
WHERE is_header
