-- uses: scoped_messages
SELECT chat_id, scope, sender, count(*) FILTER (is_media) AS n FROM scoped_messages GROUP BY ALL
