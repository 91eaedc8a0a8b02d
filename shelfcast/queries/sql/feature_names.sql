-- The 21 model inputs, in order.
SELECT ['dow', 'week', 'month', 'year', 'is_weekend', 'price', 'on_promo', 'holiday',
        'sales_lag_1', 'sales_lag_2', 'sales_lag_3', 'sales_lag_7', 'sales_lag_14', 'sales_lag_28',
        'sales_rollmean_7', 'sales_rollstd_7', 'sales_rollmean_14', 'sales_rollstd_14',
        'sales_rollmean_28', 'sales_rollstd_28', 'promo_last7'] AS names
