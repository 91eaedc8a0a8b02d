-- uses: build_features
SELECT store_id, sku_id, lag_rows, count(now) AS n_pairs,
       CASE WHEN count(now) >= 3 AND count(DISTINCT now) > 1 AND count(DISTINCT earlier) > 1 THEN corr(now, earlier) END
           AS correlation
FROM (
    SELECT *, if(lagged IS NULL, NULL, sales) AS now, if(sales IS NULL, NULL, lagged) AS earlier
    FROM (
        SELECT store_id, sku_id, sales, unnest([1, 2, 3, 7, 14, 28]) AS lag_rows,
               unnest([sales_lag_1, sales_lag_2, sales_lag_3, sales_lag_7, sales_lag_14, sales_lag_28]) AS lagged
        FROM build_features
    )
)
GROUP BY ALL
