-- uses: export_sorted_panel
SELECT position, date, store_id, sku_id, sales FROM export_sorted_panel
