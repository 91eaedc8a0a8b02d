-- uses: issued_forecasts, deciding_updates
SELECT date, store_id, sku_id, issued_on, forecast, sales, sales - forecast AS error
FROM issued_forecasts JOIN deciding_updates USING (store_id, sku_id, date)
WHERE NOT withdrawn AND sales IS NOT NULL
