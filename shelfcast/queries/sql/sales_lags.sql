-- uses: build_features
SELECT date, store_id, sku_id, COLUMNS('^sales_lag_') FROM build_features
