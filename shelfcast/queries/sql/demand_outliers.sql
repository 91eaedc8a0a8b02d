-- uses: build_features
SELECT date, store_id, sku_id, sales, sales_rollmean_28, sales_rollstd_28,
       (sales - sales_rollmean_28) / nullif(sales_rollstd_28, 0) AS score,
       (on_promo = 1 OR holiday = 1) IS TRUE AS explained
FROM build_features
WHERE round(abs(score), 6) > 3
