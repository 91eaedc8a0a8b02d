-- uses: model_leaves
SELECT store_id, sku_id, model_id, 'store=' || store_id || '__sku=' || sku_id AS model_key, n_versions,
       feature_cols, base_score, len(trees)::INT AS n_trees, n_leaves, max_depth
FROM current_models
JOIN (
    SELECT model_id, count(*) AS n_leaves, max(len(tests))::INT AS max_depth FROM model_leaves GROUP BY ALL
) USING (model_id)
