-- uses: (history_messages) as assemble_messages, chat_stats
SELECT * FROM chat_stats
