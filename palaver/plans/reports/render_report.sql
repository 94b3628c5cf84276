-- uses: chat_stats
WITH sections(section, stat, heading) AS (
    VALUES (1, 'sender', 'Messages per sender'), (2, 'media', 'Media files sent'),
           (3, 'date', 'Busiest dates'), (4, 'time', 'Busiest times of day'),
           (5, 'text', 'Most repeated messages'), (6, 'word', 'Most used words'),
           (7, 'long_word', 'Most used long words'), (8, 'flagged_word', 'Most used flagged words'),
           (9, 'smiley', 'Most used smileys'), (10, 'streak', NULL), (11, 'silence', NULL)
), blocks AS (
    SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY sender NULLS FIRST)::INT - 1 AS block
    FROM (SELECT DISTINCT chat_id, sender FROM chat_stats)
)
SELECT chat_id, block, section, 0 AS position, sender, heading AS caption, NULL AS entry
FROM (SELECT *, unnest(range(1, 10))::INT AS section FROM blocks) JOIN sections USING (section)
UNION ALL
SELECT s.chat_id, block, section, rank, s.sender,
       CASE WHEN section > 9 THEN 'Longest ' || stat || ' of ' ||
           if(block = 0, if(is_group, 'the group:', 'the conversation:'),
                         if(is_group, 'this member:', 'this person:')) END,
       CASE WHEN section > 9 THEN concat(n, ' days from ', strftime(from_day, '%-m/%-d/%y'),
                                         ' to ', strftime(to_day, '%-m/%-d/%y'))
            WHEN section > 7 THEN concat('(', item, ', ', n, ')')
            WHEN section = 2 THEN n::VARCHAR
            ELSE concat('(', item, ',', n, ')') END
FROM chat_stats s
JOIN sections USING (stat)
JOIN blocks b ON b.chat_id = s.chat_id AND b.sender IS NOT DISTINCT FROM s.sender
LEFT JOIN chats c ON c.chat_id = s.chat_id
