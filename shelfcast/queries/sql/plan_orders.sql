-- uses: latest_sigma, default_safety_factor
SELECT *, round_even(greatest(0, forecast + sigma * (FROM default_safety_factor)), 0) AS recommended_order_qty
FROM (
    SELECT forecast_id, date, store_id, sku_id, if(isfinite(forecast), forecast, NULL) AS forecast, issued_on,
           coalesce(sigma, 3) AS sigma
    FROM planner_forecasts LEFT JOIN latest_sigma USING (store_id, sku_id)
)
