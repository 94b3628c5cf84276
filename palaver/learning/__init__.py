"""Machine learning on chats: topics, mood classification, style clustering and lexicon expansion."""
