-- uses: training_rows
SELECT DISTINCT store_id, sku_id, n_complete FROM training_rows
