-- uses: build_features
SELECT date, store_id, sku_id, sales, dow, week, month, year, is_weekend, price, on_promo, holiday,
       COLUMNS('^sales_'), promo_last7
FROM build_features
