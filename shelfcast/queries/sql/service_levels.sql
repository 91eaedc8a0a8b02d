-- uses: cost_levels
SELECT cost_id, sku_id, valid_from, used_default, underage_cost, alpha, z FROM cost_levels WHERE cost_id IS NOT NULL
