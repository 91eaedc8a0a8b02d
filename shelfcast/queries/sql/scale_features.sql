-- uses: feature_drift
SELECT store_id, sku_id, feature, scale FROM feature_drift
