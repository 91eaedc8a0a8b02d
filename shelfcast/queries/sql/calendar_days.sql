-- uses: panel
-- Every day from each series' first to its last, with its panel row if there is one.
SELECT *
FROM (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date, store_id, sku_id
    FROM panel
    GROUP BY store_id, sku_id
)
LEFT JOIN panel USING (store_id, sku_id, date)
