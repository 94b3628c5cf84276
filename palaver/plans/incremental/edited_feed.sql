-- The feed as its edits and deletions leave it.
-- uses: apply_message_edits
SELECT f.* REPLACE (e.body AS body) FROM feed_messages f JOIN apply_message_edits e USING (message_id)
