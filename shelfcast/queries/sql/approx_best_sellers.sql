-- uses: panel
SELECT month_start, sku_id, sum(sales) AS units, sum(sum(sales)) OVER (PARTITION BY month_start) AS month_units
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM panel WHERE sales > 0)
GROUP BY month_start, sku_id
QUALIFY 100 * units >= month_units
