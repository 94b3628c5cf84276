-- uses: assemble_messages
WITH parts AS (
    SELECT *,
           regexp_extract(time_raw, '^(\d\d?)[:.](\d\d)(?::(\d\d))?(?:[ \x{202F}]([AaPp])[Mm])?\z',
                          ['h', 'm', 's', 'half']) AS t,
           try_cast(t['h'] AS INT) AS h, try_cast(t['m'] AS INT) AS m,
           coalesce(try_cast(t['s'] AS INT), 0) AS s,
           CASE WHEN t['half'] = '' THEN if(h < 24, h, NULL)
                WHEN h BETWEEN 1 AND 12 THEN h % 12 + if(upper(t['half']) = 'P', 12, 0) END AS hour
    FROM assemble_messages
)
SELECT chat_id, seq, sender, kind, time_raw,
       if(m < 60 AND s < 60, day + to_seconds(hour * 3600 + m * 60 + s), NULL) AS sent_at
FROM parts
