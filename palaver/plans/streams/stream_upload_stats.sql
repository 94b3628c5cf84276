-- uses: newest_upload_lines as export_lines, chat_stats
SELECT * FROM (SELECT DISTINCT chat_id, upload_id FROM export_lines) JOIN chat_stats USING (chat_id)
