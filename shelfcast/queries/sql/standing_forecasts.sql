-- uses: issued_forecasts
SELECT * FROM issued_forecasts QUALIFY issued_on = max(issued_on) OVER (PARTITION BY store_id, sku_id, date)
