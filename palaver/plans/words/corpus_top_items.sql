-- uses: item_counts
WITH totals AS (
    SELECT stat, item, sum(n)::BIGINT AS n, count(*) AS n_chats
    FROM item_counts WHERE scope = 'combined' AND stat NOT IN ('sender', 'date', 'time')
    GROUP BY ALL
)
SELECT stat, row_number() OVER (PARTITION BY stat ORDER BY n DESC, item)::INT AS rank,
       item, n, n_chats
FROM totals QUALIFY rank <= 100
