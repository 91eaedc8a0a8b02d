-- uses: forecast_paths
SELECT store_id, step, count(*) AS n, avg(abs(sales - forecast)) AS mae, sqrt(avg((sales - forecast) ^ 2)) AS rmse
FROM forecast_paths JOIN panel USING (store_id, sku_id, date)
WHERE kind = 'backtest' AND sales IS NOT NULL
GROUP BY ALL
