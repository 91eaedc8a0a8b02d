-- Each day's update with the highest number.
SELECT date, store_id, sku_id,
       CASE WHEN isfinite(sales) THEN sales END AS sales,
       CASE WHEN isfinite(price) THEN price END AS price,
       on_promo, holiday, update_id, withdrawn IS TRUE AS withdrawn
FROM sales_updates
WHERE store_id <> '' AND sku_id <> '' AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, date ORDER BY update_id DESC) = 1
