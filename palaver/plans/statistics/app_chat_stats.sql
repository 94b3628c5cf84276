-- uses: messages_from_table as assemble_messages, chat_stats
SELECT * FROM chat_stats
