SELECT regexp_replace(entry, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS word, count(*) AS n_entries
FROM flagged_words WHERE word <> '' GROUP BY ALL
