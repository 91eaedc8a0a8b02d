-- uses: histories, extend_history
-- The features of both histories, and of the delivered one extended by each series' next day.
SELECT *,
       (isodow(date) - 1)::INT AS dow, week(date)::INT AS week, month(date)::INT AS month, year(date)::INT AS year,
       (isodow(date) >= 6)::INT AS is_weekend,
       lag(sales, 1) OVER series AS sales_lag_1,
       lag(sales, 2) OVER series AS sales_lag_2,
       lag(sales, 3) OVER series AS sales_lag_3,
       lag(sales, 7) OVER series AS sales_lag_7,
       lag(sales, 14) OVER series AS sales_lag_14,
       lag(sales, 28) OVER series AS sales_lag_28,
       CASE WHEN count(sales) OVER last7 = 7 THEN avg(sales) OVER last7 END AS sales_rollmean_7,
       CASE WHEN count(sales) OVER last7 = 7 THEN list_stddev_samp(list(sales) OVER last7) END AS sales_rollstd_7,
       CASE WHEN count(sales) OVER last14 = 14 THEN avg(sales) OVER last14 END AS sales_rollmean_14,
       CASE WHEN count(sales) OVER last14 = 14 THEN list_stddev_samp(list(sales) OVER last14) END AS sales_rollstd_14,
       CASE WHEN count(sales) OVER last28 = 28 THEN avg(sales) OVER last28 END AS sales_rollmean_28,
       CASE WHEN count(sales) OVER last28 = 28 THEN list_stddev_samp(list(sales) OVER last28) END AS sales_rollstd_28,
       CASE WHEN count(on_promo) OVER last7 = 7 THEN avg(on_promo) OVER last7 END AS promo_last7
FROM (
    SELECT * FROM histories
    UNION ALL
    SELECT 'extended', * EXCLUDE (record_id, step) FROM extend_history WHERE step <= 1
)
WINDOW series AS (PARTITION BY history, store_id, sku_id ORDER BY date),
       last7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       last14 AS (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       last28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
