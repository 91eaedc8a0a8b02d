-- uses: ingest_sales_csv
SELECT * EXCLUDE (upload_id, line_no), upload_id, line_no
FROM ingest_sales_csv
QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, date ORDER BY upload_id DESC, line_no DESC) = 1
