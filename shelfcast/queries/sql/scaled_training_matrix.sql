-- uses: scale_features
SELECT date, store_id, sku_id, is_test, sales,
       dow / scale['dow'] AS dow,
       week / scale['week'] AS week,
       month / scale['month'] AS month,
       year / scale['year'] AS year,
       is_weekend / scale['is_weekend'] AS is_weekend,
       price / scale['price'] AS price,
       on_promo / scale['on_promo'] AS on_promo,
       holiday / scale['holiday'] AS holiday,
       sales_lag_1 / scale['sales_lag_1'] AS sales_lag_1,
       sales_lag_2 / scale['sales_lag_2'] AS sales_lag_2,
       sales_lag_3 / scale['sales_lag_3'] AS sales_lag_3,
       sales_lag_7 / scale['sales_lag_7'] AS sales_lag_7,
       sales_lag_14 / scale['sales_lag_14'] AS sales_lag_14,
       sales_lag_28 / scale['sales_lag_28'] AS sales_lag_28,
       sales_rollmean_7 / scale['sales_rollmean_7'] AS sales_rollmean_7,
       sales_rollstd_7 / scale['sales_rollstd_7'] AS sales_rollstd_7,
       sales_rollmean_14 / scale['sales_rollmean_14'] AS sales_rollmean_14,
       sales_rollstd_14 / scale['sales_rollstd_14'] AS sales_rollstd_14,
       sales_rollmean_28 / scale['sales_rollmean_28'] AS sales_rollmean_28,
       sales_rollstd_28 / scale['sales_rollstd_28'] AS sales_rollstd_28,
       promo_last7 / scale['promo_last7'] AS promo_last7
FROM training_rows
JOIN (
    SELECT store_id, sku_id, map_from_entries(list((feature, scale))) AS scale FROM scale_features GROUP BY ALL
) USING (store_id, sku_id)
