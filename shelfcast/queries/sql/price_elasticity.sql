-- uses: panel
SELECT sku_id, count(*) AS n, count(DISTINCT store_id) AS n_stores,
       CASE WHEN bool_or(price_varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (
    SELECT store_id, sku_id, price > min(price) OVER series AS price_varies,
           ln(price) - avg(ln(price)) OVER series AS x, ln(sales) - avg(ln(sales)) OVER series AS y
    FROM panel
    WHERE sales > 0 AND price > 0
    WINDOW series AS (PARTITION BY store_id, sku_id)
)
GROUP BY ALL
