-- uses: item_counts
SELECT chat_id, scope, sender, item, n, rank
FROM item_counts WHERE stat = 'date' AND rank <= if(scope = 'combined', 5, 3)
