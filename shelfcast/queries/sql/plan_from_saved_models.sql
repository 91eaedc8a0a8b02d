-- uses: forecast_from_saved_models, safety_stock_by_series
SELECT date, store_id, sku_id, forecast, sigma,
       round_even(greatest(0, forecast + safety_stock), 0) AS recommended_order_qty
FROM forecast_from_saved_models JOIN safety_stock_by_series USING (store_id, sku_id)
