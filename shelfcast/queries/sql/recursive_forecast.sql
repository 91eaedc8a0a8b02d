-- uses: forecast_paths
SELECT date, store_id, sku_id, step, forecast FROM forecast_paths WHERE kind = 'plain'
