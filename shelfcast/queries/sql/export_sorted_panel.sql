-- uses: panel
SELECT row_number() OVER (ORDER BY store_id, sku_id, date) AS position, * EXCLUDE (record_id) FROM panel
