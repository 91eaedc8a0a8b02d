-- uses: score_holdout
SELECT *,
       CASE WHEN mae <= least(lag7_mae, mean28_mae) + 1e-9 THEN 'model'
            WHEN lag7_mae <= mean28_mae + 1e-9 THEN 'lag7'
            ELSE 'mean28'
       END AS best
FROM (
    SELECT store_id, sku_id, count(*) AS n_test,
           avg(abs(sales - prediction)) AS mae, sqrt(avg((sales - prediction) ^ 2)) AS rmse,
           avg(abs(sales - sales_lag_7)) AS lag7_mae, avg(abs(sales - sales_rollmean_28)) AS mean28_mae
    FROM score_holdout JOIN training_rows USING (store_id, sku_id, date, sales)
    GROUP BY ALL
)
