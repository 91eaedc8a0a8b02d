-- uses: issued_forecasts
SELECT date, store_id, sku_id, count(*) AS n_issues,
       arg_min(forecast, issued_on) AS first_forecast, arg_max(forecast, issued_on) AS last_forecast,
       sum(change) AS total_change, max(change) AS largest_change
FROM (
    SELECT *, abs(forecast - lag(forecast) OVER (PARTITION BY store_id, sku_id, date ORDER BY issued_on)) AS change
    FROM issued_forecasts
)
GROUP BY ALL
HAVING count(*) > 1
