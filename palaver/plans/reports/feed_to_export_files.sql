-- uses: messages_from_table
WITH files AS (
    SELECT chat_id,
           regexp_split_to_array(
               string_agg(concat(date_raw, ', ', time_raw, ' - ',
                                 if(kind = 'message', sender || ': ', ''), text, chr(10)),
                          '' ORDER BY seq),
               '\r\n|\r|\n')[:-2] AS parts
    FROM messages_from_table WHERE date_raw IS NOT NULL GROUP BY chat_id
)
SELECT chat_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM files
