-- uses: training_rows, model_leaves
SELECT date, store_id, sku_id, model_id, sales, any_value(base_score) + sum(value) AS prediction
FROM training_rows JOIN model_leaves USING (store_id, sku_id)
WHERE is_test AND len([t FOR t IN tests IF (inputs[t.input] / t.scale < t.threshold) <> t.is_below]) = 0
GROUP BY ALL
