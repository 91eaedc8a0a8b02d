-- uses: plan_orders
SELECT (row_number() OVER (ORDER BY store_id NULLS LAST, sku_id NULLS LAST, date NULLS LAST, forecast_id))::INT
           AS position,
       forecast_id, date, store_id, sku_id, forecast, recommended_order_qty
FROM plan_orders
QUALIFY position <= 20
