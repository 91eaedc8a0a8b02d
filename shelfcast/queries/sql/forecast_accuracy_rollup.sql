-- uses: forecast_pairs
SELECT level, member, count(*) AS n, sum(forecast) AS forecast_total, sum(sales) AS sales_total,
       avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse, sum(abs(error)) / nullif(sum(abs(sales)), 0) AS wape
FROM (
    SELECT *, unnest(['all', 'store', 'sku', 'lead']) AS level,
           unnest(['all', store_id, sku_id, lead_days::VARCHAR]) AS member
    FROM forecast_pairs
)
GROUP BY ALL
