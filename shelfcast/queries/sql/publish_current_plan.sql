-- uses: plan_from_saved_models, replan_changed_series
SELECT 1 AS run, date, store_id, sku_id, forecast, recommended_order_qty FROM plan_from_saved_models
UNION ALL
SELECT 2 AS run, date, store_id, sku_id, forecast, recommended_order_qty FROM replan_changed_series
