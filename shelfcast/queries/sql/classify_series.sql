-- uses: panel
SELECT *,
       CASE WHEN units = 0 THEN 'C'
            WHEN 100 * coalesce(sum(units) OVER larger, 0) < 80 * sum(units) OVER () THEN 'A'
            WHEN 100 * coalesce(sum(units) OVER larger, 0) < 95 * sum(units) OVER () THEN 'B'
            ELSE 'C'
       END AS volume_class
FROM (
    SELECT store_id, sku_id, sum(demand) AS units, avg((demand = 0)::INT) AS zero_share,
           stddev_samp(demand) / nullif(avg(demand), 0) AS variation
    FROM (SELECT *, greatest(sales, 0) AS demand FROM panel WHERE sales IS NOT NULL)
    GROUP BY ALL
)
WINDOW larger AS (ORDER BY round(units, 6) DESC, store_id, sku_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
