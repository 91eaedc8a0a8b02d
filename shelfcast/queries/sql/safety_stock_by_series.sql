-- uses: latest_sigma, default_safety_factor
SELECT store_id, sku_id, window_end, coalesce(demand_std_28, 0) = 0 AS used_default,
       sigma, sigma * (FROM default_safety_factor) AS safety_stock
FROM latest_sigma
LEFT JOIN (
    SELECT store_id, sku_id, date AS window_end, demand_std_28 FROM demand_volatility
) USING (store_id, sku_id, window_end)
