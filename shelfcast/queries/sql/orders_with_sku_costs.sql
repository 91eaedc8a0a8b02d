-- uses: attach_sigma, cost_timeline
SELECT date, store_id, day.sku_id, forecast, cost_id, coalesce(alpha, 10 / 11) AS alpha, sigma,
       round_even(round(greatest(0, forecast + sigma * coalesce(z, (FROM default_safety_factor))), 9), 0)
           AS recommended_order_qty
FROM attach_sigma AS day
ASOF LEFT JOIN cost_timeline AS entry ON day.sku_id = entry.sku_id AND date >= valid_from
