-- uses: standing_forecasts
SELECT date, store_id, sku_id, issued_on, forecast FROM standing_forecasts
