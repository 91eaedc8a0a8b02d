-- uses: service_levels
SELECT *
FROM service_levels
WHERE sku_id <> '' AND valid_from IS NOT NULL
QUALIFY cost_id = max(cost_id) OVER (PARTITION BY sku_id, valid_from)
