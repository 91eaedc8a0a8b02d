-- uses: select_features
-- The rows with sales and all features, counted from the end of their series, with the features also as a list.
SELECT *,
       list_value(*COLUMNS(* EXCLUDE (date, store_id, sku_id, sales))) AS inputs,
       count(*) OVER (PARTITION BY store_id, sku_id) AS n_complete,
       row_number() OVER (PARTITION BY store_id, sku_id ORDER BY date DESC) AS recency
FROM (SELECT * FROM select_features WHERE COLUMNS(*) IS NOT NULL)
