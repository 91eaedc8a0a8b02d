-- uses: history_features, model_leaves
-- A leaf that needs a inputs from the target and b from the baseline is a game whose Shapley values are known.
WITH days AS (
    SELECT store_id, sku_id, date,
           list_value(dow, week, month, year, is_weekend, price, on_promo, holiday, *COLUMNS('^sales_'), promo_last7)
               AS inputs
    FROM history_features
    WHERE history = 'extended'
), ends AS (
    SELECT store_id, sku_id, list(inputs ORDER BY date DESC)[:2] AS latest FROM days GROUP BY ALL
), passes AS (
    SELECT model_id, tree, node, t.input,
           bool_and((coalesce(latest[1][t.input], 0) / t.scale < t.threshold) = t.is_below) AS by_target,
           bool_and((coalesce(latest[2][t.input], 0) / t.scale < t.threshold) = t.is_below) AS by_baseline
    FROM (SELECT *, unnest(tests) AS t FROM model_leaves JOIN ends USING (store_id, sku_id))
    GROUP BY model_id, tree, node, t.input
), leaves AS (
    SELECT store_id, sku_id, model_id, base_score, tree, node, value,
           count(*) FILTER (NOT by_baseline) AS a, count(*) FILTER (NOT by_target) AS b,
           count(*) FILTER (NOT by_target AND NOT by_baseline) = 0 AS is_reachable
    FROM model_leaves SEMI JOIN ends USING (store_id, sku_id) LEFT JOIN passes USING (model_id, tree, node)
    GROUP BY ALL
), contributions AS (
    SELECT model_id, (SELECT names FROM feature_names)[input] AS feature,
           sum(value * gamma(a + 1) * gamma(b + 1) / gamma(a + b + 1) / if(by_target, a, -b)) AS contribution
    FROM leaves JOIN passes USING (model_id, tree, node)
    WHERE is_reachable AND by_target <> by_baseline
    GROUP BY model_id, input
), predictions AS (
    SELECT store_id, sku_id, model_id,
           base_score + sum(value) FILTER (b = 0) AS forecast,
           base_score + sum(value) FILTER (a = 0) AS baseline_prediction
    FROM leaves
    GROUP BY store_id, sku_id, model_id, base_score
)
SELECT store_id, sku_id, feature, coalesce(contribution, 0) AS contribution, forecast, baseline_prediction
FROM predictions
JOIN (SELECT model_id, unnest(feature_cols) AS feature FROM current_models) USING (model_id)
LEFT JOIN contributions USING (model_id, feature)
