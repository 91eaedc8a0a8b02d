-- uses: order_quantity
SELECT * EXCLUDE (recommended_order_qty) FROM order_quantity
