"""Jobs that analyze words, phrases and terms in exported chats."""
