-- Each message twice: for its whole chat and for its sender, who is also kept as author.
-- uses: assemble_messages
SELECT * REPLACE (NULL::VARCHAR AS sender), sender AS author, 'combined' AS scope
FROM assemble_messages
UNION ALL
SELECT *, sender, 'individual' FROM assemble_messages
