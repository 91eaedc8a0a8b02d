-- uses: order_quantity
-- The orders for days after the end of their series' history.
SELECT order_quantity.*
FROM order_quantity LEFT JOIN latest_sigma USING (store_id, sku_id)
WHERE last_date IS NULL OR date > last_date
