-- uses: parse_regional_exports as assemble_messages, chat_stats
SELECT * FROM chat_stats
