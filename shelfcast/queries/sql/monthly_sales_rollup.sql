-- uses: panel
SELECT month_start, coalesce(store_id, '') AS store_id, coalesce(sku_id, '') AS sku_id, count(*) AS n_rows,
       coalesce(sum(sales), 0) AS units,
       coalesce(sum(sales) FILTER (on_promo = 1), 0) AS promo_units,
       coalesce(sum(sales * price), 0) AS revenue
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM panel)
GROUP BY month_start, CUBE (store_id, sku_id)
