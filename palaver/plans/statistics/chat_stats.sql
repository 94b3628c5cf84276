-- uses: top_senders, media_count, top_dates, top_times, top_texts, top_words, top_long_words
-- uses: top_flagged_words, top_smileys, longest_streak, longest_silence
SELECT chat_id, scope, sender, stat, coalesce(rank, 1) AS rank, item, coalesce(n, days) AS n,
       from_day, to_day
FROM (
    SELECT 'sender' AS stat, * FROM top_senders
    UNION ALL BY NAME SELECT 'media' AS stat, * FROM media_count
    UNION ALL BY NAME SELECT 'date' AS stat, * FROM top_dates
    UNION ALL BY NAME SELECT 'time' AS stat, * FROM top_times
    UNION ALL BY NAME SELECT 'text' AS stat, * FROM top_texts
    UNION ALL BY NAME SELECT 'word' AS stat, * FROM top_words
    UNION ALL BY NAME SELECT 'long_word' AS stat, * FROM top_long_words
    UNION ALL BY NAME SELECT 'flagged_word' AS stat, * FROM top_flagged_words
    UNION ALL BY NAME SELECT 'smiley' AS stat, * FROM top_smileys
    UNION ALL BY NAME SELECT 'streak' AS stat, * FROM longest_streak
    UNION ALL BY NAME SELECT 'silence' AS stat, * FROM longest_silence
)
