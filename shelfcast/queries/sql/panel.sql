-- Each day's record with the highest number, with non-finite numbers as nulls.
SELECT date, store_id, sku_id,
       CASE WHEN isfinite(sales) THEN sales END AS sales,
       CASE WHEN isfinite(price) THEN price END AS price,
       on_promo, holiday, record_id
FROM daily_sales
WHERE store_id <> '' AND sku_id <> '' AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, date ORDER BY record_id DESC) = 1
