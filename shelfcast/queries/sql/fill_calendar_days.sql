-- uses: calendar_days
SELECT date, store_id, sku_id,
       if(record_id IS NULL, 0, sales) AS sales,
       if(record_id IS NULL, last_value(price IGNORE NULLS) OVER series, price) AS price,
       if(record_id IS NULL, 0, on_promo) AS on_promo,
       if(record_id IS NULL, 0, holiday) AS holiday,
       record_id IS NULL AS is_filled
FROM calendar_days
WINDOW series AS (PARTITION BY store_id, sku_id ORDER BY date)
