-- uses: panel
SELECT sku_id, ['promo', 'holiday', 'both'][on_promo + 2 * holiday] AS kind, count(*) AS n_days,
       sum(sales) AS units, sum(baseline) AS baseline_units,
       CASE WHEN sum(baseline) > 1e-9 THEN sum(sales) / sum(baseline) END AS lift
FROM (
    SELECT *, avg(sales) FILTER (on_promo + holiday = 0) OVER (PARTITION BY store_id, sku_id, isodow(date)) AS baseline
    FROM panel
    WHERE sales IS NOT NULL AND on_promo IN (0, 1) AND holiday IN (0, 1)
)
WHERE on_promo + holiday > 0 AND baseline IS NOT NULL
GROUP BY ALL
