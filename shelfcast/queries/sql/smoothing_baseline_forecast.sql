-- uses: panel
SELECT store_id, sku_id, n, weight, fit.level AS forecast, sqrt(fit.squares / nullif(n - 1, 0)) AS rmse
FROM (
    SELECT *,
           list_reduce([{'level': value, 'squares': 0::DOUBLE} FOR value IN sales], lambda so_far, next: {
               'level': so_far.level + weight * (next.level - so_far.level),
               'squares': so_far.squares + (next.level - so_far.level) ^ 2
           }) AS fit
    FROM (
        SELECT store_id, sku_id, count(*) AS n, list(sales ORDER BY date) AS sales, unnest(range(1, 10)) / 10 AS weight
        FROM panel
        WHERE sales IS NOT NULL
        GROUP BY store_id, sku_id
    )
    QUALIFY fit['squares'] <= min(fit['squares']) OVER (PARTITION BY store_id, sku_id) + 1e-6
)
QUALIFY weight = min(weight) OVER (PARTITION BY store_id, sku_id)
