SELECT store_id, received_at::DATE AS received_on, count(DISTINCT record_id) AS n_records,
       count(DISTINCT record_id) FILTER (received_at::DATE - date > 1) AS n_late,
       max(received_at::DATE - date)::INT AS max_delay_days
FROM daily_sales
WHERE store_id <> '' AND sku_id <> '' AND date IS NOT NULL
GROUP BY ALL
