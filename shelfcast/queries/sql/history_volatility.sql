-- uses: histories
-- For both histories, the deviation of the 28 rows up to each row, and the sigma that holds from that row on.
SELECT *,
       coalesce(nullif(last_value(demand_std_28 IGNORE NULLS)
                       OVER (PARTITION BY history, store_id, sku_id ORDER BY date), 0), 3) AS sigma,
       date = max(date) OVER (PARTITION BY history, store_id, sku_id) AS is_last
FROM (
    SELECT history, date, store_id, sku_id, sales,
           CASE WHEN count(sales) OVER run = 28 THEN list_stddev_samp(list(sales) OVER run) END AS demand_std_28
    FROM histories
    WINDOW run AS (PARTITION BY history, store_id, sku_id ORDER BY date ROWS 27 PRECEDING)
)
