-- uses: build_features
SELECT date, store_id, sku_id, promo_last7 FROM build_features
