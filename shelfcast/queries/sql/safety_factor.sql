-- uses: cost_timeline
SELECT sku_id, valid_from, alpha, z FROM cost_timeline QUALIFY valid_from = max(valid_from) OVER (PARTITION BY sku_id)
