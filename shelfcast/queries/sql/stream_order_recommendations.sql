-- uses: plan_orders, standing_forecasts
SELECT date, store_id, sku_id, forecast_id, issued_on, forecast, sigma, recommended_order_qty
FROM plan_orders SEMI JOIN standing_forecasts USING (forecast_id)
