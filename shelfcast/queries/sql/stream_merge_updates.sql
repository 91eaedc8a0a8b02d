-- uses: panel, deciding_updates
SELECT * EXCLUDE (record_id), NULL::BIGINT AS update_id
FROM panel ANTI JOIN deciding_updates USING (store_id, sku_id, date)
UNION ALL
SELECT * EXCLUDE (withdrawn) FROM deciding_updates WHERE NOT withdrawn
