-- uses: forecast_pairs, standing_forecasts
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY round(sum(abs(error)), 6) DESC, sku_id))::INT AS position,
       sku_id, count(*) AS n, sum(abs(error)) AS abs_error, count(*) FILTER (forecast < sales) AS n_under
FROM forecast_pairs SEMI JOIN standing_forecasts USING (forecast_id)
GROUP BY store_id, sku_id
QUALIFY position <= 5
