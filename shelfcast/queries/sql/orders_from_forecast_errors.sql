-- uses: coming_orders, forecast_pairs
SELECT *, round_even(greatest(0, forecast + sigma * (FROM default_safety_factor)), 0) AS recommended_order_qty
FROM (
    SELECT date, store_id, sku_id, forecast, coalesce(len(errors), 0)::INT AS n_errors,
           if(n_errors = 28 AND list_stddev_samp(errors) >= 1e-9, list_stddev_samp(errors), 3) AS sigma
    FROM coming_orders
    LEFT JOIN (
        SELECT store_id, sku_id, list(error ORDER BY date DESC)[:28] AS errors
        FROM forecast_pairs SEMI JOIN standing_forecasts USING (forecast_id)
        GROUP BY store_id, sku_id
    ) USING (store_id, sku_id)
)
