-- uses: cost_timeline
SELECT sku_id, valid_from, lead(valid_from) OVER (PARTITION BY sku_id ORDER BY valid_from) - 1 AS valid_to, alpha
FROM cost_timeline
