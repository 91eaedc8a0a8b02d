-- uses: forecast_pairs, standing_forecasts, default_safety_factor
SELECT store_id, sku_id, count(*) AS n_days, count(*) FILTER (demand > units) AS n_stockouts, sum(units) AS ordered,
       sum(greatest(0, demand - units)) AS shortage, sum(greatest(0, units - demand)) AS leftover,
       5 * shortage + 0.5 * leftover AS cost
FROM (
    SELECT store_id, sku_id, greatest(0, sales) AS demand,
           round_even(greatest(0, forecast + sigma * (FROM default_safety_factor)), 0) AS units
    FROM forecast_pairs SEMI JOIN standing_forecasts USING (forecast_id)
)
GROUP BY store_id, sku_id
