-- uses: build_features
SELECT date, store_id, sku_id, COLUMNS('^sales_rollstd_') FROM build_features
