-- uses: checked_lines
SELECT upload_id, line_no, date::DATE AS date, store_id, sku_id,
       numbers[1] AS sales, numbers[2] AS price, numbers[3]::INT AS on_promo, numbers[4]::INT AS holiday
FROM checked_lines
WHERE reason IS NULL
