-- uses: panel
SELECT store_id, date_trunc('week', date)::DATE AS week_start, count(*) AS n_rows,
       coalesce(sum(sales), 0) AS units, coalesce(sum(sales * price), 0) AS revenue
FROM panel
GROUP BY ALL
