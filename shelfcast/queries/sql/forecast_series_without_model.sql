-- uses: future_frame, safety_stock_by_series
SELECT date, store_id, sku_id, forecast, sigma,
       round_even(greatest(0, forecast + safety_stock), 0) AS recommended_order_qty
FROM (SELECT store_id, sku_id, list_avg(list(sales ORDER BY date DESC)[:28]) AS forecast FROM panel GROUP BY ALL)
JOIN future_frame USING (store_id, sku_id)
JOIN safety_stock_by_series USING (store_id, sku_id)
ANTI JOIN saved_models USING (store_id, sku_id)
