-- uses: conversation_messages as assemble_messages, chat_stats
SELECT * EXCLUDE (from_day, to_day)
FROM chat_stats WHERE stat IN ('sender', 'text', 'word', 'long_word')
