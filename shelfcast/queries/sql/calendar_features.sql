-- uses: build_features
SELECT date, store_id, sku_id, dow, week, month, year, is_weekend FROM build_features
