-- uses: upload_lines, feature_names
SELECT upload_id,
       list_has_all(header, ['date', 'store_id', 'sku_id', 'sales']) AS usable,
       [name FOR name IN ['date', 'store_id', 'sku_id', 'sales'] IF NOT list_contains(header, name)] AS missing_columns,
       [name FOR name IN header
        IF name NOT IN ('date', 'store_id', 'sku_id', 'sales', 'price', 'on_promo', 'holiday')] AS extra_columns,
       [name FOR name IN names
        IF usable AND (name NOT IN ('price', 'on_promo', 'holiday', 'promo_last7')
                       OR list_contains(header, replace(name, 'promo_last7', 'on_promo')))] AS feature_cols,
       n_lines,
       if(content IS NULL, upload_id, min(upload_id) OVER (PARTITION BY content)) AS first_upload_id
FROM sales_uploads
JOIN (
    SELECT upload_id, header, count(*) FILTER (line_no > 1 AND raw_line <> '') AS n_lines,
           (SELECT names FROM feature_names) AS names
    FROM upload_lines
    GROUP BY upload_id, header
) USING (upload_id)
