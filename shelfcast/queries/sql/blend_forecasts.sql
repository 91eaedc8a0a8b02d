-- uses: forecast_from_saved_models, score_holdout, standing_forecasts
SELECT date, store_id, sku_id, coalesce(n, 0)::INT AS n_pairs,
       if(largest_gap > 1e-9, least(greatest(slope, 0), 1), 1) AS weight,
       model.forecast AS model_forecast, planner.forecast AS planner_forecast,
       coalesce(weight * model.forecast + (1 - weight) * planner.forecast, model.forecast) AS forecast
FROM forecast_from_saved_models AS model
LEFT JOIN standing_forecasts AS planner USING (store_id, sku_id, date)
LEFT JOIN (
    SELECT store_id, sku_id, count(*) AS n, max(abs(prediction - forecast)) AS largest_gap,
           sum((prediction - forecast) * (sales - forecast)) / nullif(sum((prediction - forecast) ^ 2), 0) AS slope
    FROM score_holdout JOIN standing_forecasts USING (store_id, sku_id, date)
    GROUP BY ALL
) USING (store_id, sku_id)
