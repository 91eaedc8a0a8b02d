-- uses: order_quantity
SELECT sku_id, date, count(*) AS n_stores, sum(recommended_order_qty) AS order_total,
       sqrt(sum(sigma ^ 2)) AS pooled_sigma,
       round_even(greatest(0, sum(forecast) + pooled_sigma * (FROM default_safety_factor)), 0) AS pooled_order_qty
FROM order_quantity
GROUP BY sku_id, date
