-- uses: item_counts
SELECT chat_id, scope, sender, item, n, rank
FROM item_counts WHERE stat = 'long_word' AND rank <= if(scope = 'combined', 10, 4)
