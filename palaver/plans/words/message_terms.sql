-- Every occurrence of a term in what people typed.
-- uses: assemble_messages
SELECT * FROM (
    SELECT chat_id, seq, day, unnest(regexp_extract_all(lower(text), '[\pL\pM]{3,}')) AS term
    FROM assemble_messages WHERE kind = 'message' AND NOT is_media
) WHERE term NOT IN (SELECT word FROM stop_words)
