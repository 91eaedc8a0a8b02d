-- uses: panel
SELECT * EXCLUDE (record_id) FROM panel SEMI JOIN saved_models USING (store_id, sku_id)
