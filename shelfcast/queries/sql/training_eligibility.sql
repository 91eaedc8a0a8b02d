-- uses: complete_rows
SELECT store_id, sku_id, count(*) AS n_rows, count(recency) AS n_complete, count(recency) > 58 AS eligible,
       CASE WHEN eligible THEN count(recency) - 28 END AS n_train,
       CASE WHEN eligible THEN min(date) FILTER (recency <= 28) END AS holdout_start,
       CASE WHEN eligible THEN max(date) FILTER (recency <= 28) END AS holdout_end
FROM panel LEFT JOIN complete_rows USING (store_id, sku_id, date)
GROUP BY store_id, sku_id
