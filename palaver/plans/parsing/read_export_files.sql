WITH files AS (
    SELECT upload_id, chat_id,
           regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\r|\n') AS parts
    FROM export_files
)
SELECT upload_id, chat_id, line_no, line
FROM (SELECT *, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM files)
WHERE line_no < len(parts) OR line <> ''
