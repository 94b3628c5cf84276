-- uses: item_counts
SELECT chat_id, scope, sender, item, n, rank
FROM item_counts WHERE stat = 'sender' AND rank <= if(scope = 'combined', 50, 1)
