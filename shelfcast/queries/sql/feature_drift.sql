-- uses: training_rows, feature_names
SELECT * EXCLUDE (deviation),
       if(deviation > 1e-12 * abs(train_mean), deviation, 1) AS scale,
       if(abs(holdout_mean - train_mean) / scale < 1e-9, 0, (holdout_mean - train_mean) / scale) AS drift
FROM (
    SELECT store_id, sku_id, feature,
           avg(value) FILTER (NOT is_test) AS train_mean,
           avg(value) FILTER (is_test) AS holdout_mean,
           stddev_pop(value) FILTER (NOT is_test) AS deviation
    FROM (
        SELECT store_id, sku_id, is_test, unnest((SELECT names FROM feature_names)) AS feature, unnest(inputs) AS value
        FROM training_rows
    )
    GROUP BY ALL
)
