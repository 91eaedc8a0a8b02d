SELECT *, count(*) OVER (PARTITION BY store_id, sku_id) AS n_versions
FROM saved_models
QUALIFY model_id = max(model_id) OVER (PARTITION BY store_id, sku_id)
