-- uses: model_nodes, feature_names
-- Each leaf with the tests on the way to it. A row of inputs that passes them all gets the leaf's value.
WITH RECURSIVE walks AS (
    SELECT model_id, tree, node, []::STRUCT(input INT, scale DOUBLE, threshold DOUBLE, is_below BOOLEAN)[] AS tests
    FROM model_nodes
    WHERE node = 0
    UNION ALL
    SELECT model_id, tree, if(is_below, left_child, right_child),
           list_append(tests, {'input': input, 'scale': scale, 'threshold': threshold, 'is_below': is_below})
    FROM walks
    JOIN (
        SELECT *, list_position((SELECT names FROM feature_names), feature) AS input, unnest([true, false]) AS is_below
        FROM model_nodes
        WHERE feature IS NOT NULL
    ) USING (model_id, tree, node)
)
SELECT store_id, sku_id, model_id, base_score, tree, node, tests, value
FROM walks JOIN model_nodes USING (model_id, tree, node)
WHERE feature IS NULL
