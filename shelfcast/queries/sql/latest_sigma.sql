-- uses: demand_volatility
SELECT store_id, sku_id, max(date) AS last_date, max(date) FILTER (demand_std_28 IS NOT NULL) AS window_end,
       arg_max(sigma, date) AS sigma
FROM demand_volatility
GROUP BY ALL
