-- uses: panel
SELECT store_id, sku_id, max(date) AS last_date, arg_max_null(price, date) AS last_price FROM panel GROUP BY ALL
