-- uses: build_features
SELECT date, store_id, sku_id, sales, coalesce(COLUMNS(* EXCLUDE (date, store_id, sku_id, sales)), 0)
FROM build_features
