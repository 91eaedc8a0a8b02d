-- uses: normalize_keys
SELECT date, store_id, sku_id,
       sum(quantity) AS sales,
       sum(amount) FILTER (is_priced) / sum(quantity) FILTER (is_priced) AS price,
       (count(*) FILTER (isfinite(discount) AND discount > 0) > 0)::INT AS on_promo,
       count(*) AS n_lines
FROM (SELECT *, isfinite(amount) AND quantity > 0 AS is_priced FROM normalize_keys)
WHERE date IS NOT NULL AND store_id IS NOT NULL AND sku_id IS NOT NULL AND isfinite(quantity)
GROUP BY ALL
