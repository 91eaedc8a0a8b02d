-- uses: current_models
-- One row per node of each current model. A leaf has no feature.
SELECT * EXCLUDE (feature_cols, scale, input), feature_cols[input + 1] AS feature, scale[input + 1] AS scale
FROM (
    SELECT * EXCLUDE (lists), (generate_subscripts(lists.feature, 1) - 1)::INT AS node,
           unnest(lists.feature) AS input, unnest(lists.threshold) AS threshold,
           unnest(lists.left_child) AS left_child, unnest(lists.right_child) AS right_child,
           unnest(lists.value) AS value
    FROM (
        SELECT store_id, sku_id, model_id, base_score, feature_cols, scale,
               (generate_subscripts(trees, 1) - 1)::INT AS tree, unnest(trees) AS lists
        FROM current_models
    )
)
