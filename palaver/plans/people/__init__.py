"""Jobs that analyze the participants of exported chats."""
