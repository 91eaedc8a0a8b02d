-- uses: panel
SELECT coalesce(record.store_id, '') AS store_id,
       sum(n_copies)::BIGINT AS n_rows,
       sum(n_copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (NOT is_keyed) AS n_unkeyed,
       count(*) FILTER (is_keyed AND panel.date IS NULL) AS n_superseded,
       count(panel.date) AS n_panel,
       count(DISTINCT panel.sku_id) AS n_series,
       count(panel.date) - count(sales) AS n_missing_sales,
       count(*) FILTER (sales < 0) AS n_negative_sales,
       count(*) FILTER (on_promo NOT IN (0, 1) OR holiday NOT IN (0, 1)) AS n_bad_flags
FROM (
    SELECT record_id, store_id, (store_id <> '' AND sku_id <> '' AND date IS NOT NULL) IS TRUE AS is_keyed,
           count(*) AS n_copies
    FROM daily_sales
    GROUP BY ALL
) AS record
LEFT JOIN panel USING (record_id)
GROUP BY 1
