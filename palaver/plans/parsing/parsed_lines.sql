-- Every line with the header it belongs to. The other fields mean something on headers only.
WITH cut AS (
    SELECT *,
           regexp_matches(line, '^\d\d?/\d\d?/\d\d?,') AS is_header,
           regexp_matches(line, '(?s)^[^-]*-.') AS has_time,
           regexp_extract(line, '(?s)^([^,]*),([^-]*)-?(.*)', ['date', 'time', 'rest']) AS field,
           regexp_extract(line, '^(\d\d?)/(\d\d?)/(\d\d),', ['m', 'd', 'y']) AS part
    FROM export_lines
), raw AS (
    SELECT *,
           CASE WHEN NOT has_time THEN 'malformed'
                WHEN contains(field.rest, ':') THEN 'message'
                ELSE 'notification' END AS kind,
           CASE kind WHEN 'malformed' THEN 'unavailable'
                     WHEN 'notification' THEN 'Notification'
                     ELSE split_part(field.rest, ':', 1) END AS raw_sender,
           CASE WHEN has_time THEN regexp_replace(field.rest, '^[^:]*:', '')
                ELSE regexp_replace(line, '^[^,]*,', '') END AS raw_text
    FROM cut
)
SELECT chat_id, line_no, line, is_header, kind,
       max(line_no) FILTER (is_header) OVER (PARTITION BY chat_id ORDER BY line_no) AS seq,
       field.date AS date_raw,
       try_cast('20' || part.y || '-' || part.m || '-' || part.d AS DATE) AS day,
       if(has_time, regexp_replace(field.time, '^[\x00- ]+|[\x00- ]+$', '', 'g'), NULL) AS time_raw,
       regexp_replace(raw_sender, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS sender,
       regexp_replace(raw_text, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS first_text
FROM raw
