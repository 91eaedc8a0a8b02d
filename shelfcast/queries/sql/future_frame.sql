-- uses: series_last_state
SELECT store_id, sku_id, last_date + step AS date, last_price AS price, 0 AS on_promo, 0 AS holiday, step
FROM (SELECT *, unnest(generate_series(1, 14))::INT AS step FROM series_last_state)
