-- uses: panel, current_models
SELECT store_id, sku_id,
       CASE WHEN model_id IS NULL THEN 'no_model' WHEN count(date) = 0 THEN 'no_history' ELSE 'covered' END AS status,
       model_id, count(date) AS n_rows, max(date) AS last_date,
       if(model_id IS NULL, NULL, count(*) FILTER (date > saved_at::DATE)) AS n_rows_since_saved
FROM panel FULL JOIN current_models USING (store_id, sku_id)
GROUP BY store_id, sku_id, model_id
