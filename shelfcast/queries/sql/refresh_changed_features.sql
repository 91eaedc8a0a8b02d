-- uses: history_features
SELECT * EXCLUDE (history, first_update)
FROM history_features
JOIN (SELECT store_id, sku_id, min(date) AS first_update FROM deciding_updates GROUP BY ALL) USING (store_id, sku_id)
WHERE history = 'merged' AND date >= first_update
