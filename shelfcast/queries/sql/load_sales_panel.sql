-- uses: panel
SELECT panel.*, count(DISTINCT delivered.record_id) AS n_versions, count(*) AS n_deliveries
FROM panel JOIN daily_sales AS delivered USING (store_id, sku_id, date)
GROUP BY ALL
