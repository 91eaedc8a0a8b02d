-- uses: histories
-- Where forecasts start: at the end of either history, with planned drivers, and at four earlier cutoffs.
SELECT kind, store_id, sku_id, cutoff,
       list(sales ORDER BY date DESC)[:28] AS past_sales,
       list(on_promo ORDER BY date DESC)[:7] AS past_promos,
       arg_max_null(price, date) AS last_price
FROM (
    SELECT *, max(date) OVER (PARTITION BY history, store_id, sku_id) - days_back AS cutoff
    FROM histories
    JOIN (
        VALUES ('plain', 'delivered', 0), ('planned', 'delivered', 0), ('replanned', 'merged', 0),
               ('backtest', 'delivered', 14), ('backtest', 'delivered', 28),
               ('backtest', 'delivered', 42), ('backtest', 'delivered', 56)
    ) AS kinds (kind, history, days_back) USING (history)
)
WHERE date <= cutoff
GROUP BY kind, store_id, sku_id, cutoff
HAVING max(date) = cutoff
