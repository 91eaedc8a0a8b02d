-- uses: forecast_from_saved_models
SELECT date, store_id, sku_id, price, on_promo, holiday, planned.forecast, plain.forecast AS base_forecast
FROM forecast_paths AS planned JOIN forecast_from_saved_models AS plain USING (store_id, sku_id, date)
WHERE kind = 'planned'
