-- uses: parsed_lines
SELECT chat_id, line_no, line,
       CASE WHEN NOT bool_or(is_header) OVER (PARTITION BY chat_id) THEN 'no_header'
            WHEN seq IS NULL THEN 'preamble'
            WHEN is_header AND kind = 'malformed' THEN 'malformed'
            WHEN is_header AND day IS NULL THEN 'bad_date' END AS reason
FROM parsed_lines QUALIFY reason IS NOT NULL
