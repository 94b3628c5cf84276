-- The lines of the uploads, each upload standing in for a chat.
-- uses: read_export_files
SELECT upload_id AS chat_id, line_no, line FROM read_export_files
