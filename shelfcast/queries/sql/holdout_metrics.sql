-- uses: training_rows
SELECT store_id, sku_id, avg(abs(sales - sales_lag_7)) AS mae, sqrt(avg((sales - sales_lag_7) ^ 2)) AS rmse,
       count(*) AS n_test
FROM training_rows
WHERE is_test
GROUP BY ALL
