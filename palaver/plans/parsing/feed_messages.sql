-- Each message of the feed once.
SELECT DISTINCT * FROM app_messages
