-- uses: model_nodes
SELECT store_id, sku_id, tree, node, feature, threshold * scale AS threshold,
       if(feature IS NULL, NULL, left_child) AS left_child,
       if(feature IS NULL, NULL, right_child) AS right_child,
       if(feature IS NULL, value, NULL) AS value
FROM model_nodes
