-- uses: upload_lines as export_lines, assemble_messages
SELECT upload_id, f.chat_id, m.* EXCLUDE (chat_id)
FROM assemble_messages m JOIN export_files f ON f.upload_id = m.chat_id
