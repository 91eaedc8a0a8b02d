-- uses: order_quantity
-- Every ordered unit is listed and ranked.
SELECT date, store_id, sku_id, recommended_order_qty, count(unit) AS allocated_qty
FROM order_quantity
LEFT JOIN (
    SELECT date, store_id, sku_id, unit
    FROM (SELECT *, unnest(generate_series(1, recommended_order_qty::BIGINT)) AS unit FROM order_quantity)
    WINDOW pool AS (PARTITION BY sku_id, date)
    QUALIFY row_number() OVER (pool ORDER BY round((unit - forecast) / sigma, 9), store_id)
            <= count(*) OVER pool * 4 // 5
) USING (date, store_id, sku_id)
GROUP BY ALL
