-- uses: calendar_days
SELECT store_id, sku_id, min(date) AS start_date, max(date) AS end_date,
       count(*)::INT AS n_days, count(record_id)::INT AS n_null_rows
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY store_id, sku_id ORDER BY date))::INT AS run
    FROM calendar_days
    WHERE sales IS NULL
)
GROUP BY store_id, sku_id, run
