-- uses: history_features
SELECT store_id, sku_id, * EXCLUDE (history, store_id, sku_id, sales)
FROM history_features
WHERE history = 'extended'
QUALIFY date = max(date) OVER (PARTITION BY store_id, sku_id)
