-- uses: forecast_paths, history_volatility, default_safety_factor
SELECT path.date, store_id, sku_id, forecast, sigma,
       round_even(greatest(0, forecast + sigma * (FROM default_safety_factor)), 0) AS recommended_order_qty,
       is_touched IS TRUE AS replanned
FROM forecast_paths AS path
JOIN history_volatility USING (store_id, sku_id)
LEFT JOIN (SELECT DISTINCT store_id, sku_id, true AS is_touched FROM deciding_updates) USING (store_id, sku_id)
WHERE kind = 'replanned' AND history = 'merged' AND is_last
