-- The last word of every issue on every day.
SELECT *, (date - issued_on)::INT AS lead_days
FROM planner_forecasts
WHERE store_id <> '' AND sku_id <> '' AND date IS NOT NULL AND issued_on IS NOT NULL AND isfinite(forecast)
QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY store_id, sku_id, date, issued_on)
