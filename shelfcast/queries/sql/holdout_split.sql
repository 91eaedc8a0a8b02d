-- uses: training_rows
SELECT date, store_id, sku_id, sales, is_test FROM training_rows
